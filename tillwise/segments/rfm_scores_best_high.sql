WITH turned AS (
    SELECT customer_id, recency_days, frequency, monetary::DOUBLE AS monetary,
           6 - r_score AS r_score, 6 - f_score AS f_score, 6 - m_score AS m_score
    FROM $scored_customers
)
SELECT turned.*, rfm_segment FROM turned JOIN $segment_rules USING (r_score, f_score, m_score)
