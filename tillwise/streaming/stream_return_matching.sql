WITH sales AS (
    SELECT * FROM order_feed
    WHERE status = 'Completed'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at, event_id) = 1
)
SELECT order_id, s.customer_id, s.product_id, s.revenue,
       make_timestamp(epoch_us(s.changed_at)) AS sold_at,
       make_timestamp(epoch_us(min(r.changed_at))) AS returned_at
FROM sales s JOIN order_feed r USING (order_id)
WHERE r.status = 'Returned'
  AND r.changed_at BETWEEN s.changed_at AND s.changed_at + INTERVAL 720 HOUR
GROUP BY ALL
