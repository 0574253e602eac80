SELECT as_of, customer_id, sum(revenue) AS spent, CASE
    WHEN as_of - max(order_date) > 365 AND count(*) >= 3 AND spent > 10000 THEN 'High Value Churned'
    WHEN as_of - max(order_date) > 180 AND count(*) >= 2 THEN 'At Risk'
    WHEN as_of - max(order_date) > 90 THEN 'Slipping Away'
    ELSE 'Active'
END AS churn_status
FROM (SELECT (DATE '2023-01-01' + to_months(n::INTEGER))::DATE AS as_of FROM range(22) months (n))
JOIN $dated_sales ON order_date < as_of
SEMI JOIN shop_customers USING (customer_id)
GROUP BY as_of, customer_id
