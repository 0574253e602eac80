SELECT rfm_segment, count(*) AS customer_count, avg(recency_days) AS avg_recency,
       avg(frequency) AS avg_frequency, sum(monetary) / count(*) AS avg_monetary,
       sum(monetary)::DOUBLE AS total_revenue
FROM $scored_customers
WHERE rfm_segment IN ('Champions', 'At Risk', 'Cant Lose Them', 'Lost')
GROUP BY rfm_segment
ORDER BY total_revenue DESC, rfm_segment
