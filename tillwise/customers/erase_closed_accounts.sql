WITH closed AS (
    SELECT customer_id, true AS is_closed FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC)
        = 1 AND op = 'delete'
),
everything AS (
    SELECT 'shop_customers' AS table_name, * FROM shop_customers
    UNION ALL BY NAME SELECT 'customer_feed' AS table_name, * FROM customer_feed
    UNION ALL BY NAME SELECT 'shop_orders' AS table_name, * FROM shop_orders
    UNION ALL BY NAME SELECT 'order_feed' AS table_name, * FROM order_feed
    UNION ALL BY NAME SELECT 'campaign_contacts' AS table_name, * FROM campaign_contacts
),
counted AS (
    SELECT table_name, customer_id, revenue,
           list_count([UNPACK(COLUMNS(* EXCLUDE (table_name))::VARCHAR)]) AS filled,
           list_count([full_name, email, phone, gender, region, channel, tier])
               + (signup_date IS NOT NULL)::INTEGER AS personal
    FROM everything
),
treated AS (
    SELECT table_name, revenue, is_closed, table_name LIKE '%order%' AS is_order,
           is_closed IS NULL OR is_order OR table_name = 'customer_feed' AS stays,
           if(is_closed AND is_order, 'ERASED', customer_id) AS id,
           filled - if(is_closed, personal, 0) AS fields
    FROM counted LEFT JOIN closed USING (customer_id)
)
SELECT table_name, count(stays) AS rows_before, count(is_closed) AS closed_rows,
       count(*) FILTER (stays) AS rows_after, count(DISTINCT id) FILTER (stays) AS ids_after,
       coalesce(sum(fields) FILTER (stays), 0)::BIGINT AS filled_fields,
       if(table_name LIKE '%order%', coalesce(sum(revenue), 0), NULL)::DOUBLE AS revenue_after
FROM unnest(['shop_customers', 'customer_feed', 'shop_orders', 'order_feed', 'campaign_contacts'])
    AS names (table_name)
LEFT JOIN treated USING (table_name)
GROUP BY table_name
