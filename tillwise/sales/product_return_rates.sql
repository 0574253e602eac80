SELECT product_id, category,
       count(*) FILTER (status = 'Completed') AS completed_orders,
       count(*) FILTER (status = 'Returned') AS returned_orders,
       count(*) FILTER (status = 'Cancelled') AS cancelled_orders,
       sum(if(status IN ('Returned', 'Cancelled'), revenue, 0))::DOUBLE AS lost_revenue,
       100 * returned_orders / nullif(completed_orders + returned_orders, 0) AS return_rate_pct
FROM shop_products LEFT JOIN shop_orders USING (product_id)
GROUP BY product_id, category
