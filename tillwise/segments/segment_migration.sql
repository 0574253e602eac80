WITH scored AS (
    SELECT as_of, customer_id, sum(revenue) AS spent,
           ntile(5) OVER (PARTITION BY as_of ORDER BY max(order_date) DESC, customer_id) AS r_score,
           ntile(5) OVER (PARTITION BY as_of ORDER BY count(*) DESC, customer_id) AS f_score,
           ntile(5) OVER (PARTITION BY as_of ORDER BY sum(revenue) DESC, customer_id) AS m_score
    FROM $dated_sales
    SEMI JOIN shop_customers USING (customer_id)
    JOIN (VALUES (DATE '2024-04-01'), (DATE '2024-10-01')) days (as_of) ON order_date < as_of
    GROUP BY as_of, customer_id
),
labelled AS (SELECT * FROM scored JOIN $segment_rules USING (r_score, f_score, m_score))
SELECT coalesce(a.rfm_segment, 'New') AS from_segment, b.rfm_segment AS to_segment,
       count(*) AS customer_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY a.rfm_segment) AS share_pct,
       sum(b.spent - coalesce(a.spent, 0))::DOUBLE AS added_spend
FROM labelled b LEFT JOIN labelled a ON a.customer_id = b.customer_id AND a.as_of < b.as_of
WHERE b.as_of = DATE '2024-10-01'
GROUP BY a.rfm_segment, b.rfm_segment
