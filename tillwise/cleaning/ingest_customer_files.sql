WITH records AS (
    SELECT file_name, line_no, regexp_replace(line, '\A\x{FEFF}', '') AS record FROM customer_lines
),
cut AS (
    SELECT *, regexp_extract_all(record || ',', '("([^"]|"")*"|[^",][^,]*|),', 1) AS pieces
    FROM records
    WHERE record NOT IN (
        '', 'customer_id,full_name,email,phone,gender,region,channel,tier,signup_date'
    )
),
judged AS (
    SELECT *, CASE
        WHEN array_to_string(pieces, ',') IS DISTINCT FROM record THEN 'bad_quote'
        WHEN len(pieces) > 9 THEN 'wide'
        WHEN len(pieces) < 9 THEN 'short'
        ELSE 'ok'
    END AS verdict,
    if(verdict IN ('ok', 'short'),
       [nullif(if(p[1] = '"', replace(p[2:-2], '""', '"'), p), '') FOR p IN pieces], NULL) AS f
    FROM cut
)
SELECT file_name, line_no, verdict, f[1] AS customer_id, f[2] AS full_name, f[3] AS email,
       f[4] AS phone, f[5] AS gender, f[6] AS region, f[7] AS channel, f[8] AS tier,
       f[9] AS signup_date
FROM judged
