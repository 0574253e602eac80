SELECT *, (SELECT count(*) FROM $rfm_summary) AS rfm_segments,
       (SELECT count(*) FROM $churn_risk) AS silent_customers
FROM $sales_kpis
