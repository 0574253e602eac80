SELECT customer_id, min(order_date) AS first_day,
       list(order_date ORDER BY order_date)[2] AS second_day
FROM $purchase_days
GROUP BY customer_id
