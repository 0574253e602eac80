WITH texts AS (
    SELECT order_date AS text FROM raw_orders UNION SELECT signup_date FROM raw_customers
),
parsed AS (
    SELECT text, regexp_full_match(text, '\d{4}-\d\d?-\d\d?') AS is_iso, CASE
        WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d?') THEN try_strptime(text, '%Y-%m-%d')
        WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN try_strptime(text, '%m/%d/%Y')
        WHEN regexp_full_match(text, '\d\d?-\d\d?-\d{4}') THEN try_strptime(text, '%d-%m-%Y')
        WHEN regexp_full_match(text, '\d{4}/\d\d?/\d\d?') THEN try_strptime(text, '%Y/%m/%d')
    END::DATE AS day
    FROM texts
)
SELECT * FROM parsed WHERE year(day) > 0
