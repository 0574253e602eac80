WITH spread AS (
    SELECT cohort, customer_id, revenue, month_number AS bought_in, unnest(range(13))::INTEGER AS n
    FROM $cohort_orders
)
SELECT cohort, n AS month_number, count(DISTINCT customer_id) AS cohort_size,
       sum(if(bought_in = n, revenue, 0))::DOUBLE AS month_revenue,
       sum(if(bought_in <= n, revenue, 0))::DOUBLE AS cumulative_revenue,
       cumulative_revenue / cohort_size AS revenue_per_customer
FROM spread
WHERE strptime(cohort, '%Y-%m') + to_months(n) <= (SELECT max(order_date) FROM $dated_sales)
GROUP BY cohort, n
