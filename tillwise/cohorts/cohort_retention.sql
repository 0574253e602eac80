SELECT cohort, first(count(DISTINCT customer_id)) OVER from_start AS cohort_size, month_number,
       count(DISTINCT customer_id) AS active,
       (2000 * active + cohort_size) // (2 * cohort_size) / 10 AS retention_pct
FROM $cohort_orders
GROUP BY cohort, month_number
WINDOW from_start AS (PARTITION BY cohort ORDER BY month_number)
ORDER BY cohort, month_number
