SELECT * FROM shop_customers ANTI JOIN customer_feed USING (customer_id)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, received_at, op)
FROM customer_feed
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND op <> 'delete'
