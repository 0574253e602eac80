SELECT window_end, row_number() OVER best_first::INTEGER AS place, category, product_name,
       count(*) AS total_orders, sum(revenue)::DOUBLE AS total_revenue
FROM $current_order_versions
JOIN shop_products USING (product_id)
JOIN (
    SELECT unnest(generate_series(DATE '2024-10-07', DATE '2024-12-31', INTERVAL 1 DAY))::DATE
        AS window_end
) ON order_date BETWEEN window_end - 6 AND window_end
WHERE status = 'Completed'
GROUP BY window_end, category, product_name
WINDOW best_first AS (PARTITION BY window_end ORDER BY sum(revenue) DESC, category, product_name)
QUALIFY place <= 10
