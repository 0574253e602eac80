SELECT CASE churn_status WHEN 'High Value Churned' THEN '🔴' ELSE '🟠' END AS status_icon,
       full_name, email, tier, region, total_orders,
       format('₱{:,}', round_even(r.total_spent, 0)::BIGINT) AS total_spent,
       last_order_date::VARCHAR AS last_order_date, days_since_order, churn_status
FROM $silent_customers r
WHERE churn_status IN ('High Value Churned', 'At Risk')
ORDER BY r.total_spent DESC, days_since_order DESC, customer_id
