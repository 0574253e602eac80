SELECT order_id, order_date, customer_id, product_id, quantity, unit_price, discount, status,
       revenue::DOUBLE AS revenue, count(*) AS copies,
       (sum(revenue) - min(revenue))::DOUBLE AS surplus_revenue
FROM $clean_orders
WHERE order_id IS NOT NULL
GROUP BY ALL
HAVING copies > 1
