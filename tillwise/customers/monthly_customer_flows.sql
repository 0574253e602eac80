WITH buyers AS (
    SELECT list(DISTINCT date_trunc('month', order_date)::DATE) AS months
    FROM $dated_sales
    GROUP BY customer_id
),
states AS (
    SELECT month, list_min(months) = month AS is_first, list_contains(months, month) AS bought,
           list_contains(months, (month - INTERVAL 1 MONTH)::DATE) AS bought_before
    FROM $sales_months JOIN buyers ON list_min(months) <= month
)
SELECT strftime(month, '%Y-%m') AS sales_month,
       count(*) FILTER (bought) AS active,
       count(*) FILTER (is_first) AS new_customers,
       count(*) FILTER (bought AND bought_before) AS retained,
       count(*) FILTER (bought AND NOT bought_before AND NOT is_first) AS won_back,
       count(*) FILTER (bought_before AND NOT bought) AS lapsed
FROM states
GROUP BY month
