SELECT category,
       count(DISTINCT customer_id) AS unique_customers,
       count(*) AS total_orders,
       sum(revenue)::DOUBLE AS total_revenue,
       ((200 * sum(revenue))::HUGEINT + sign(sum(revenue)) * count(*)) // (2 * count(*)) / 100
           AS avg_order_value,
       ((2000 * sum(discount))::HUGEINT + sign(sum(discount)) * count(*)) // (2 * count(*)) / 10
           AS avg_discount_pct
FROM $completed_orders JOIN shop_products USING (product_id)
GROUP BY category
ORDER BY total_revenue DESC, category
