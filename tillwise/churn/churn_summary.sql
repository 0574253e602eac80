SELECT churn_status, count(*) AS customer_count, sum(spent) / count(*) AS avg_spent,
       sum(spent)::DOUBLE AS total_spent, avg(days_since_order) AS avg_days_silent
FROM (SELECT churn_status, days_since_order, total_spent AS spent FROM $silent_customers)
GROUP BY churn_status
ORDER BY total_spent DESC, churn_status
