SELECT *
FROM (SELECT cohort, 'm' || month_number AS heading, retention_pct FROM $cohort_retention)
PIVOT (max(retention_pct) FOR heading IN (m0, m1, m2, m3, m4, m5, m6, m7, m8, m9, m10, m11, m12))
ORDER BY cohort
