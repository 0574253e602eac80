SELECT category, product_name, count(*) AS total_orders, sum(revenue)::DOUBLE AS total_revenue,
       ((200 * sum(revenue))::HUGEINT + sign(sum(revenue)) * count(*)) // (2 * count(*)) / 100
           AS avg_order_value,
       row_number() OVER (ORDER BY sum(revenue) DESC, category, product_name) <= 3 AS is_top_three
FROM $completed_orders JOIN shop_products USING (product_id)
GROUP BY category, product_name
ORDER BY total_revenue DESC, category, product_name
LIMIT 10
