SELECT order_id, revenue, ntile(5) OVER (ORDER BY revenue DESC, order_id)::INTEGER AS bucket
FROM $completed_orders
