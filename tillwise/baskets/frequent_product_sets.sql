WITH RECURSIVE bought AS (SELECT DISTINCT customer_id, product_id FROM $completed_orders),
buyers AS (SELECT count(DISTINCT customer_id) AS n FROM bought),
holders (customer_id, product_ids) AS (
    SELECT DISTINCT customer_id, []::VARCHAR[] FROM bought
    UNION ALL
    SELECT customer_id, list_append(product_ids, product_id)
    FROM holders JOIN bought USING (customer_id)
    WHERE coalesce(product_id > product_ids[-1], true)
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id)
        >= (SELECT greatest(5, n / 200) FROM buyers)
)
SELECT product_ids, len(product_ids)::INTEGER AS set_size, count(*) AS customer_count,
       100 * count(*) / (SELECT n FROM buyers) AS support_pct
FROM holders
WHERE len(product_ids) >= 2
GROUP BY product_ids
