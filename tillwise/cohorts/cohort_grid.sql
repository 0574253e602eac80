SELECT cohort, coalesce(COLUMNS(* EXCLUDE cohort), 0) AS "\0" FROM $cohort_matrix ORDER BY cohort
