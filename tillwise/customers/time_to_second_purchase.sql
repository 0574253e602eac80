WITH waits AS (
    SELECT tier, coalesce(second_day < DATE '2024-10-01', false) AS is_comeback,
           (if(is_comeback, second_day, DATE '2024-09-30') - first_day)::INTEGER AS wait_days
    FROM $first_two_purchases JOIN shop_customers USING (customer_id)
    WHERE first_day < DATE '2024-10-01'
),
comebacks AS (
    SELECT tier, wait_days,
           (SELECT count(*) FROM waits o WHERE o.tier = w.tier AND o.wait_days >= w.wait_days)
               AS at_risk,
           count(*) AS came_back
    FROM waits w
    WHERE is_comeback
    GROUP BY tier, wait_days
)
SELECT *, product(1 - came_back / at_risk) OVER (PARTITION BY tier ORDER BY wait_days) AS still_away
FROM comebacks
