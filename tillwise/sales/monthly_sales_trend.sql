WITH totals AS (
    SELECT month, count(revenue) AS total_orders, count(DISTINCT customer_id) AS active_customers,
           coalesce(sum(revenue), 0) AS earned,
           ((200 * sum(revenue))::HUGEINT + sign(sum(revenue)) * count(*)) // (2 * count(*)) / 100
               AS avg_order_value
    FROM $sales_months LEFT JOIN $dated_sales ON date_trunc('month', order_date) = month
    GROUP BY month
)
SELECT strftime(t.month, '%Y-%m') AS sales_month, t.total_orders, t.active_customers,
       t.earned::DOUBLE AS total_revenue, t.avg_order_value,
       100 * (t.earned - m.earned) / nullif(m.earned, 0) AS month_change_pct,
       100 * (t.earned - y.earned) / nullif(y.earned, 0) AS year_change_pct
FROM totals t
LEFT JOIN totals m ON m.month = t.month - INTERVAL 1 MONTH
LEFT JOIN totals y ON y.month = t.month - INTERVAL 1 YEAR
