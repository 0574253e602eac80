SELECT grouping(region, channel, tier, category)::INTEGER AS rolled_up,
       region, channel, tier, category, count(*) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers, sum(revenue)::DOUBLE AS total_revenue
FROM $completed_orders JOIN shop_customers USING (customer_id) JOIN shop_products USING (product_id)
GROUP BY CUBE (region, channel, tier, category)
HAVING count(*) > 0
