SELECT count(*) AS silent_customers,
       count(*) FILTER (churn_status = 'High Value Churned') AS high_value_churned
FROM $churn_risk
