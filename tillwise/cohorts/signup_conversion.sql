WITH covered AS (
    SELECT min(order_date) AS first_day, max(order_date) AS last_day FROM $dated_sales
),
waits AS (
    SELECT signup_date, first_order_date - signup_date AS wait, total_orders IS NOT NULL AS bought,
           signup_date >= first_day AND signup_date + 30 <= least(last_day, DATE '2024-09-30')
               AND NOT (bought AND wait IS NULL) AS rated
    FROM shop_customers LEFT JOIN $customer_totals USING (customer_id), covered
    WHERE signup_date < DATE '2024-10-01'
)
SELECT strftime(signup_date, '%Y-%m') AS signup_month, count(*) AS accounts,
       count(*) FILTER (wait < 0) AS bought_before,
       count(*) FILTER (wait BETWEEN 0 AND 30) AS bought_soon,
       count(*) FILTER (wait > 30) AS bought_later,
       count(*) FILTER (bought AND wait IS NULL) AS bought_undated,
       count(*) FILTER (NOT bought) AS never_bought,
       count(*) FILTER (rated) AS rated_accounts,
       (2000 * count(*) FILTER (rated AND wait <= 30) + rated_accounts)
           // nullif(2 * rated_accounts, 0) / 10 AS conversion_pct
FROM waits
GROUP BY signup_month
