WITH RECURSIVE held AS (SELECT * FROM $monthly_statuses WHERE as_of >= DATE '2023-10-01'),
statuses AS (SELECT unnest(['Active', 'Slipping Away', 'At Risk', 'High Value Churned']) AS status),
observed AS (
    SELECT a.churn_status AS origin, b.churn_status AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY a.churn_status) AS rate
    FROM held a
    JOIN held b ON a.customer_id = b.customer_id AND b.as_of = a.as_of + INTERVAL 1 MONTH
    GROUP BY a.churn_status, b.churn_status
),
rates AS (
    SELECT * FROM observed
    UNION ALL
    SELECT status, status, if(status IN (SELECT origin FROM observed), 0, 1) FROM statuses
),
projected (months_ahead, churn_status, expected_customers) AS (
    SELECT 0, status, count(customer_id)::DOUBLE
    FROM statuses LEFT JOIN held ON churn_status = status AND as_of = DATE '2024-10-01'
    GROUP BY status
    UNION ALL
    SELECT months_ahead + 1, target, sum(expected_customers * rate)
    FROM projected JOIN rates ON origin = churn_status
    WHERE months_ahead < 12
    GROUP BY months_ahead, target
)
SELECT * FROM projected WHERE months_ahead > 0
