SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY sum(revenue) DESC, product_name)::INTEGER
           AS place,
       product_name, count(*) AS total_orders, sum(revenue)::DOUBLE AS total_revenue,
       100 * sum(revenue) / nullif(sum(sum(revenue)) OVER (PARTITION BY category), 0)
           AS category_share_pct
FROM $completed_orders JOIN shop_products USING (product_id)
GROUP BY category, product_name
QUALIFY place <= 10
