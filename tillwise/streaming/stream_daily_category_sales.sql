SELECT order_date, category, count(*) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers, sum(revenue)::DOUBLE AS total_revenue
FROM $current_order_versions JOIN shop_products USING (product_id)
WHERE status = 'Completed' AND order_date IS NOT NULL
GROUP BY order_date, category
