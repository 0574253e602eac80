WITH purchases AS (
    SELECT DISTINCT customer_id, event_id, order_id, product_id,
           make_timestamp(epoch_us(changed_at)) AS moment
    FROM order_feed
    WHERE status = 'Completed' AND customer_id IS NOT NULL
),
paused AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY customer_id ORDER BY moment) AS pause
    FROM purchases
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
        OVER (PARTITION BY customer_id ORDER BY moment) AS visit
    FROM paused
)
SELECT customer_id, min(moment) AS visit_start, max(moment) AS visit_end, count(*) AS event_count,
       count(DISTINCT order_id) AS order_count, count(DISTINCT product_id) AS product_count
FROM numbered
GROUP BY customer_id, visit
