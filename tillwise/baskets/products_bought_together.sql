WITH bought AS (SELECT DISTINCT customer_id, order_date, product_id FROM $dated_sales),
counted AS (
    SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY product_id) AS buyers FROM bought
)
SELECT a.product_id AS product_a, b.product_id AS product_b,
       count(DISTINCT customer_id) AS pair_customers, a.buyers AS buyers_a, b.buyers AS buyers_b,
       100 * pair_customers / least(a.buyers, b.buyers) AS attach_pct
FROM counted a JOIN counted b USING (customer_id, order_date)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
HAVING pair_customers >= 2
