WITH parsed AS $parsed_orders,
per_product AS (
    SELECT product_id,
           count(unit_price) AS usable_prices,
           count(*) - count(unit_price) AS missing_prices,
           if(product_id IS NOT NULL,
              (quantile_disc(unit_price, 0.5) - quantile_disc(-unit_price, 0.5)) / 2,
              NULL) AS median_price
    FROM parsed
    GROUP BY product_id
),
filled AS (
    SELECT coalesce(unit_price, median_price) AS price
    FROM parsed LEFT JOIN per_product USING (product_id)
)
SELECT *, coalesce(
    median_price, (SELECT (quantile_disc(price, 0.5) - quantile_disc(-price, 0.5)) / 2 FROM filled)
) AS fill_price
FROM per_product
