SELECT as_of, churn_status, count(*) AS customer_count, sum(spent)::DOUBLE AS total_spent
FROM $monthly_statuses
GROUP BY as_of, churn_status
