WITH days AS (
    SELECT customer_id, order_date, (greatest(sum(revenue), 0) * 100)::HUGEINT // 10000 AS points,
           lead(order_date, 1, DATE '2024-10-01')
               OVER (PARTITION BY customer_id ORDER BY order_date) - order_date AS pause
    FROM $dated_sales
    WHERE order_date < DATE '2024-10-01'
    GROUP BY customer_id, order_date
),
judged AS (
    SELECT *, max(pause) OVER (PARTITION BY customer_id ORDER BY order_date DESC) > 365 AS lapsed
    FROM days
)
SELECT customer_id, sum(points)::BIGINT AS points_earned,
       sum(if(lapsed, points, 0))::BIGINT AS points_lapsed,
       sum(if(lapsed, 0, points))::BIGINT AS balance,
       if(balance > 0, max(order_date) + 365, NULL) AS valid_until
FROM judged
GROUP BY customer_id
