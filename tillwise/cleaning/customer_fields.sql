SELECT CASE WHEN NOT list_contains($missing_markers, COLUMNS(*)) THEN COLUMNS(*) END AS "\0"
FROM raw_customers
