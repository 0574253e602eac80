SELECT rfm_segment, count(*) AS customer_count,
       round(sum(recency_days) / count(recency_days)) AS avg_recency_days,
       (20 * sum(frequency) + count(*)) // (2 * count(*)) / 10 AS avg_frequency,
       ((200 * sum(monetary))::HUGEINT + sign(sum(monetary)) * count(*)) // (2 * count(*)) / 100
           AS avg_monetary,
       sum(monetary)::DOUBLE AS total_revenue
FROM $scored_customers
GROUP BY rfm_segment
ORDER BY total_revenue DESC, rfm_segment
