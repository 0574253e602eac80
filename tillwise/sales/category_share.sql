SELECT category, sum(revenue)::DOUBLE AS total_revenue,
       100 * sum(revenue) / nullif(sum(sum(revenue)) OVER (), 0) AS share_pct
FROM $completed_orders JOIN shop_products USING (product_id)
GROUP BY category
