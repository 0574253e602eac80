WITH days AS (
    SELECT customer_id, order_date FROM $dated_sales
    UNION
    SELECT customer_id, order_date FROM order_feed
    WHERE status = 'Completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT customer_id, order_date + 91 AS alert_date, order_date AS last_order_date,
       lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS won_back_on
FROM days
QUALIFY alert_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
    AND coalesce(won_back_on > alert_date, true)
