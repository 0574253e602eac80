WITH sent AS (
    SELECT DISTINCT * FROM campaign_contacts
    WHERE NOT held_out AND customer_id IS NOT NULL AND sent_at IS NOT NULL
),
touches AS (
    SELECT campaign, sale, revenue, count(*) OVER (PARTITION BY sale) AS n,
           row_number() OVER (PARTITION BY sale ORDER BY sent_at, contact_id) AS place
    FROM (SELECT *, row_number() OVER () AS sale FROM $merged_sales) JOIN sent USING (customer_id)
    WHERE order_date - sent_at::DATE BETWEEN 1 AND 30
)
SELECT campaign, messages, count(DISTINCT sale) AS touched_orders,
       coalesce(sum(revenue) FILTER (place = 1), 0)::DOUBLE AS first_touch_revenue,
       coalesce(sum(revenue) FILTER (place = n), 0)::DOUBLE AS last_touch_revenue,
       coalesce(sum(revenue::DOUBLE / n), 0) AS shared_revenue
FROM (SELECT campaign, count(*) AS messages FROM sent GROUP BY campaign)
LEFT JOIN touches USING (campaign)
GROUP BY campaign, messages
