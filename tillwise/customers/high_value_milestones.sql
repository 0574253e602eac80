SELECT DISTINCT ON (customer_id) customer_id, order_date AS reached_on,
       (sum(revenue) OVER so_far)::DOUBLE AS spend_then, count(*) OVER so_far AS orders_then,
       (order_date - min(order_date) OVER so_far)::INTEGER AS days_to_reach
FROM $dated_sales
WINDOW so_far AS (PARTITION BY customer_id ORDER BY order_date)
QUALIFY spend_then > 10000
ORDER BY customer_id, order_date
