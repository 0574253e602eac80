WITH cells AS (
    SELECT rfm_segment, category, count(DISTINCT customer_id) AS unique_customers,
           sum(revenue) AS earned
    FROM $completed_orders JOIN $scored_customers USING (customer_id)
    JOIN shop_products USING (product_id)
    GROUP BY rfm_segment, category
)
SELECT rfm_segment, category, unique_customers, earned::DOUBLE AS total_revenue,
       100 * earned / nullif(sum(earned) OVER (PARTITION BY rfm_segment), 0) AS share_pct,
       share_pct / nullif(
           100 * sum(earned) OVER (PARTITION BY category) / nullif(sum(earned) OVER (), 0), 0
       ) AS affinity
FROM cells
