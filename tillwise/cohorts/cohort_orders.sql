WITH dated AS (
    SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS first_day FROM $dated_sales
)
SELECT customer_id, revenue, strftime(first_day, '%Y-%m') AS cohort,
       datediff('month', first_day, order_date)::INTEGER AS month_number
FROM dated
WHERE first_day >= DATE '2023-01-01' AND month_number <= 12
