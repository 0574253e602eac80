WITH spend AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS month, sum(revenue) AS amount
    FROM $dated_sales
    GROUP BY ALL
),
carried AS (
    SELECT customer_id, (month + INTERVAL 1 MONTH)::DATE AS month, amount AS earlier FROM spend
),
compared AS (
    SELECT *, month = min(month) OVER (PARTITION BY customer_id) AS is_new
    FROM spend FULL JOIN carried USING (customer_id, month)
)
SELECT strftime(month, '%Y-%m') AS sales_month,
       coalesce(sum(earlier), 0)::DOUBLE AS previous_revenue,
       sum(if(is_new, amount, 0))::DOUBLE AS from_new,
       sum(if(earlier IS NULL AND NOT is_new, amount, 0))::DOUBLE AS from_won_back,
       sum(if(amount > earlier, amount - earlier, 0))::DOUBLE AS from_spending_more,
       sum(if(amount < earlier, amount - earlier, 0))::DOUBLE AS from_spending_less,
       coalesce(sum(if(amount IS NULL, -earlier, 0)), 0)::DOUBLE AS from_lapsed,
       coalesce(sum(amount), 0)::DOUBLE AS total_revenue
FROM $sales_months LEFT JOIN compared USING (month)
GROUP BY month
