WITH distinct_rows AS (SELECT DISTINCT * FROM $customer_fields WHERE concat(*COLUMNS(*)) <> ''),
labels AS (SELECT DISTINCT unnest([gender, channel, tier]) AS text FROM distinct_rows),
stripped AS (
    SELECT text, regexp_replace(text, '\A[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+\z', '', 'g') AS bare
    FROM labels
    WHERE text IS NOT NULL
),
titled AS (
    SELECT text, coalesce(array_to_string(
        [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(bare, '\pL+|\PL+')], ''
    ), '') AS label
    FROM stripped
)
SELECT r.customer_id, r.full_name,
       coalesce(r.email, 'no-email@unknown.com') AS email,
       coalesce(r.phone, 'N/A') AS phone,
       g.label AS gender,
       coalesce(r.region, 'Unknown') AS region,
       c.label AS channel,
       if(t.label IN ('Bronze', 'Silver', 'Gold', 'Platinum'), t.label, 'Bronze') AS tier,
       d.day AS signup_date
FROM distinct_rows r
LEFT JOIN titled g ON g.text = r.gender
LEFT JOIN titled c ON c.text = r.channel
LEFT JOIN titled t ON t.text = r.tier
LEFT JOIN $readable_dates d ON d.text = r.signup_date AND d.is_iso
