SELECT * FROM $merge_order_feed WHERE status = 'Completed' AND order_date IS NOT NULL
