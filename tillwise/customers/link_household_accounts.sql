WITH RECURSIVE contacts AS (
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
           lower(regexp_replace(email, '\A[\s\pZ]+|[\s\pZ]+\z', '', 'g')) AS address
    FROM shop_customers
),
links (a, b) AS (
    SELECT x.customer_id, y.customer_id FROM contacts x JOIN contacts y USING (digits)
    WHERE digits <> ''
    UNION ALL
    SELECT x.customer_id, y.customer_id FROM contacts x JOIN contacts y USING (address)
    WHERE address <> '' AND NOT starts_with(address, 'no-email@')
),
reachable (customer_id, member) AS (
    SELECT customer_id, customer_id FROM shop_customers
    UNION
    SELECT customer_id, b FROM reachable JOIN links ON a = member
)
SELECT r.customer_id, min(member) AS household_id, count(*) AS household_size,
       coalesce(sum(total_spent), 0)::DOUBLE AS household_spent,
       max(last_order_date) AS household_last_order
FROM reachable r LEFT JOIN $customer_totals t ON t.customer_id = member
GROUP BY r.customer_id
