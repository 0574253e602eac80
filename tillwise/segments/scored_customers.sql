WITH scored AS (
    SELECT customer_id, days_since_order AS recency_days, total_orders AS frequency,
           total_spent AS monetary,
           ntile(5) OVER (ORDER BY days_since_order, customer_id)::INTEGER AS r_score,
           ntile(5) OVER (ORDER BY total_orders DESC, customer_id)::INTEGER AS f_score,
           ntile(5) OVER (ORDER BY total_spent DESC, customer_id)::INTEGER AS m_score
    FROM $customer_totals SEMI JOIN shop_customers USING (customer_id)
)
SELECT scored.*, rfm_segment FROM scored JOIN $segment_rules USING (r_score, f_score, m_score)
