WITH parsed AS $parsed_orders,
repaired AS (
    SELECT order_id, order_date, customer_id, product_id,
           try_cast(trunc(coalesce(quantity, (SELECT median(quantity) FROM parsed))) AS INTEGER)
               AS quantity,
           coalesce(unit_price, fill_price) AS unit_price, discount, status
    FROM parsed JOIN $price_repair_values USING (product_id)
    WHERE customer_id IS NOT NULL
)
SELECT *,
       try_cast(round_even(unit_price * quantity * (1 - discount) * 100, 0) / 100 AS DECIMAL(18, 2))
           AS revenue,
       month(order_date)::INTEGER AS order_month,
       quarter(order_date)::INTEGER AS order_quarter,
       year(order_date)::INTEGER AS order_year
FROM repaired
