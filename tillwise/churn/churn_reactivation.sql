WITH sales AS (SELECT *, order_date - DATE '2024-10-01' AS day FROM $merged_sales),
statuses AS (
    SELECT customer_id, CASE
        WHEN -max(day) > 365 AND count(*) >= 3 AND sum(revenue) > 10000 THEN 'High Value Churned'
        WHEN -max(day) > 180 AND count(*) >= 2 THEN 'At Risk'
        WHEN -max(day) > 90 THEN 'Slipping Away'
        ELSE 'Active'
    END AS churn_status
    FROM sales SEMI JOIN shop_customers USING (customer_id)
    WHERE day < 0
    GROUP BY customer_id
),
later AS (
    SELECT customer_id, sum(revenue) AS spend FROM sales WHERE day BETWEEN 0 AND 89 GROUP BY ALL
),
reach AS (SELECT least(greatest(max(day) + 1, 0), 90)::INTEGER AS days_observed FROM sales)
SELECT churn_status, count(*) AS customer_count, count(later.spend) AS came_back,
       if(days_observed = 90, (2000 * came_back + customer_count) // (2 * customer_count), NULL)
           / 10 AS comeback_pct,
       coalesce(sum(later.spend), 0)::DOUBLE AS later_revenue,
       if(days_observed = 90, later_revenue / customer_count, NULL) AS revenue_per_customer,
       days_observed
FROM statuses LEFT JOIN later USING (customer_id), reach
GROUP BY churn_status, days_observed
