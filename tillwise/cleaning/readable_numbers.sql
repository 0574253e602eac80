WITH texts AS (
    SELECT unnest([quantity, unit_price, discount]) AS text FROM raw_orders
    UNION
    SELECT base_price FROM raw_products
)
SELECT text, try_cast(text AS DOUBLE) AS number
FROM texts
WHERE regexp_full_match(text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
  AND isfinite(try_cast(text AS DOUBLE))
