WITH churned AS (
    SELECT customer_id, sum(revenue) AS spent,
           first(category ORDER BY order_date DESC, revenue DESC, category)
               FILTER (order_date IS NOT NULL AND category IS NOT NULL) AS offer_category
    FROM $merge_order_feed LEFT JOIN shop_products USING (product_id)
    WHERE status = 'Completed'
    GROUP BY customer_id
    HAVING count(*) >= 3 AND spent > 10000 AND DATE '2025-01-01' - max(order_date) > 365
),
candidates AS (
    SELECT churned.*,
           lower(regexp_replace(email, '\A[\s\pZ]+|[\s\pZ]+\z', '', 'g')) AS address, CASE
        WHEN coalesce(address, '') = '' OR address LIKE 'no-email@%' THEN 'no_email'
        WHEN customer_id IN (
            SELECT customer_id FROM campaign_contacts
            WHERE campaign <> 'New Year Return' AND NOT held_out
                AND sent_at::DATE BETWEEN DATE '2024-12-02' AND DATE '2024-12-31'
        ) THEN 'recently_contacted'
    END AS obstacle
    FROM churned JOIN $merge_customer_feed USING (customer_id)
)
SELECT customer_id, address, spent::DOUBLE AS total_spent, offer_category, coalesce(obstacle, if(
    row_number() OVER (PARTITION BY address, obstacle ORDER BY spent DESC, customer_id) = 1,
    'eligible', 'shared_email'
)) AS verdict
FROM candidates
