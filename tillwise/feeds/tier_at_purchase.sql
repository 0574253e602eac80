WITH placed AS (
    SELECT order_id, customer_id, changed_at FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at, event_id) = 1
)
SELECT p.order_id, p.customer_id, make_timestamp(epoch_us(p.changed_at)) AS placed_at,
       CASE
           WHEN f.op = 'delete' THEN 'deleted'
           WHEN f.op IS NOT NULL THEN 'feed'
           WHEN c.customer_id IS NOT NULL THEN 'stored'
           ELSE 'unknown'
       END AS origin,
       CASE origin WHEN 'feed' THEN f.tier WHEN 'stored' THEN c.tier END AS tier,
       CASE origin WHEN 'feed' THEN f.region WHEN 'stored' THEN c.region END AS region
FROM placed p
ASOF LEFT JOIN $effective_customer_changes f
    ON f.customer_id = p.customer_id AND f.changed_at <= p.changed_at
LEFT JOIN shop_customers c ON c.customer_id = p.customer_id
WHERE p.customer_id IS NOT NULL
