WITH checked AS (
    SELECT if(status = 'Completed', revenue, 0) AS earned,
           order_id IS NULL AS null_order_id,
           count(order_id) OVER (PARTITION BY order_id) > 1 AS repeated_order_id,
           order_date IS NULL AS undated,
           c.customer_id IS NULL AS unknown_customer,
           p.product_id IS NULL AS unknown_product,
           coalesce(status, '') NOT IN ('Completed', 'Returned', 'Cancelled') AS unknown_status,
           coalesce(order_date < signup_date, false) AS before_signup,
           quantity <= 0 AS bad_quantity
    FROM shop_orders o
    LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
    LEFT JOIN shop_products p ON p.product_id = o.product_id
)
SELECT check_name, count(*) FILTER (failed) AS failed_rows,
       sum(if(failed, earned, 0))::DOUBLE AS completed_revenue
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE earned) INTO NAME check_name VALUE failed)
GROUP BY check_name
