WITH versions AS $current_order_versions,
both_states AS (
    SELECT *, false AS is_after FROM shop_orders UNION ALL SELECT *, true FROM $merge_order_feed
)
SELECT strftime(order_date, '%Y-%m') AS sales_month,
       count(*) FILTER (order_id IN (SELECT order_id FROM versions)) > 0 AS rewritten,
       count(*) FILTER (status = 'Completed' AND NOT is_after) AS orders_before,
       sum(if(status = 'Completed' AND NOT is_after, revenue, 0))::DOUBLE AS revenue_before,
       count(*) FILTER (status = 'Completed' AND is_after) AS orders_after,
       sum(if(status = 'Completed' AND is_after, revenue, 0))::DOUBLE AS revenue_after
FROM both_states
GROUP BY sales_month
