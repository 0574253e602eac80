SELECT as_of,
       count(DISTINCT customer_id) FILTER (order_date = as_of) AS buyers,
       count(DISTINCT customer_id) FILTER (order_date >= as_of - 90) AS active_customers,
       count(DISTINCT customer_id) - active_customers AS silent_customers
FROM (
    SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-10-01', INTERVAL 1 DAY))::DATE
        AS as_of
)
LEFT JOIN $purchase_days ON order_date <= as_of
GROUP BY as_of
