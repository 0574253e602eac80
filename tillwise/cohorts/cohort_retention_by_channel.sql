SELECT channel, cohort, month_number,
       first(count(DISTINCT customer_id)) OVER from_start AS cohort_size,
       count(DISTINCT customer_id) AS active,
       (2000 * active + cohort_size) // (2 * cohort_size) / 10 AS retention_pct
FROM $cohort_orders JOIN shop_customers USING (customer_id)
GROUP BY channel, cohort, month_number
WINDOW from_start AS (PARTITION BY channel, cohort ORDER BY month_number)
