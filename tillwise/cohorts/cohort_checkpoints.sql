SELECT cohort, m0, m3 FROM $cohort_matrix ORDER BY cohort LIMIT 6
