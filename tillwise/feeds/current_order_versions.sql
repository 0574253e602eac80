SELECT * EXCLUDE (event_id, changed_at, received_at)
FROM order_feed
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND revenue IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, event_id DESC) = 1
