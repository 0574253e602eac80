WITH gaps AS (
    SELECT *,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM $purchase_days
)
SELECT customer_id, count(*) AS purchase_days, avg(gap) AS mean_gap, median(gap) AS median_gap,
       max(gap)::INTEGER AS max_gap,
       (DATE '2024-10-01' - max(order_date))::INTEGER AS days_since_order,
       days_since_order > max_gap AS overdue
FROM gaps
GROUP BY customer_id
HAVING count(*) > 1
