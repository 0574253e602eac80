SELECT region, category, count(*) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       sum(revenue)::DOUBLE AS total_revenue,
       100 * sum(revenue) / nullif(sum(sum(revenue)) OVER (PARTITION BY region), 0)
           AS region_share_pct
FROM shop_orders JOIN shop_customers USING (customer_id) JOIN shop_products USING (product_id)
WHERE status = 'Returned' AND order_date >= DATE '2024-01-01'
GROUP BY region, category
