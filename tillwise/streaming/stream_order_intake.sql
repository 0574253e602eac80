SELECT DISTINCT event_id, order_id,
       CASE
           WHEN customer_id IS NULL THEN 'no_customer'
           WHEN product_id IS NULL THEN 'no_product'
           WHEN revenue IS NULL THEN 'no_revenue'
           ELSE 'accepted'
       END AS verdict,
       category, received_at > changed_at + INTERVAL 24 HOUR AS is_late
FROM order_feed LEFT JOIN shop_products USING (product_id)
