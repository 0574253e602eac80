WITH sums AS (
    SELECT category, count(*) AS n, sum(discount) AS x, sum(quantity) AS y,
           nullif(n * sum(discount * discount) - x * x, 0) AS xx,
           nullif(n * sum(quantity::BIGINT * quantity) - y * y, 0) AS yy,
           n * sum(discount * quantity) - x * y AS xy
    FROM $completed_orders JOIN shop_products USING (product_id)
    GROUP BY category
)
SELECT category, n AS total_orders, (y - xy / xx * x) / n AS intercept, xy / xx AS slope,
       (xy / xx) * (xy / yy) AS r_squared
FROM sums
