WITH versions AS $current_order_versions
SELECT * FROM shop_orders ANTI JOIN versions USING (order_id)
UNION ALL
SELECT * FROM versions
