SELECT * FROM shop_orders WHERE status = 'Completed' AND order_date IS NOT NULL
