SELECT customer_id, count(*) AS total_orders, sum(revenue) AS total_spent,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       (DATE '2024-10-01' - max(order_date))::INTEGER AS days_since_order
FROM $completed_orders
GROUP BY customer_id
