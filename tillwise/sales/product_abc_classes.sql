WITH earned AS (
    SELECT product_id, category, coalesce(sum(revenue), 0) AS revenue
    FROM shop_products LEFT JOIN $completed_orders USING (product_id)
    GROUP BY product_id, category
),
ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_rank,
           sum(revenue) OVER best_first AS running, sum(revenue) OVER () AS total
    FROM earned
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, category, revenue::DOUBLE AS total_revenue, revenue_rank,
       (100 * running)::DOUBLE / nullif(total, 0)::DOUBLE AS cumulative_pct,
       CASE WHEN revenue <= 0 THEN 'C'
            WHEN 100 * (running - revenue) < 80 * total THEN 'A'
            WHEN 100 * (running - revenue) < 95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
