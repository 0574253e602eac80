SELECT customer_id, full_name, tier, region, channel, email, recency_days, frequency,
       monetary::DOUBLE AS monetary, r_score, f_score, m_score,
       (100 * r_score + 10 * f_score + m_score)::VARCHAR AS rfm_code,
       round((r_score + f_score + m_score) / 3, 2) AS rfm_avg, rfm_segment
FROM $scored_customers JOIN shop_customers USING (customer_id)
ORDER BY monetary DESC, customer_id
