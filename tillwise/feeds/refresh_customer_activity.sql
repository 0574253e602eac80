SELECT customer_id, count(*) AS total_orders, sum(revenue)::DOUBLE AS total_spent,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM $merge_order_feed
WHERE status = 'Completed'
GROUP BY customer_id
