SELECT r AS r_score, f AS f_score, m AS m_score, CASE
    WHEN least(r, f, m) >= 4 THEN 'Champions'
    WHEN least(r, f, m) >= 3 THEN 'Loyal Customers'
    WHEN r >= 3 AND f <= 2 THEN 'Potential Loyalists'
    WHEN r <= 2 AND least(f, m) >= 3 THEN 'At Risk'
    WHEN r <= 2 AND f >= 4 THEN 'Cant Lose Them'
    WHEN r = 1 AND f = 1 THEN 'Lost'
    ELSE 'Needs Attention'
END AS rfm_segment
FROM (SELECT n // 25 + 1 AS r, n // 5 % 5 + 1 AS f, n % 5 + 1 AS m FROM range(125) triples (n))
