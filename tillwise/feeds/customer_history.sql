WITH states AS (
    SELECT customer_id, NULL::TIMESTAMP AS valid_from, [tier, region, channel] AS state
    FROM shop_customers
    UNION ALL
    SELECT customer_id, make_timestamp(epoch_us(changed_at)),
           if(op = 'delete', NULL, [tier, region, channel])
    FROM $effective_customer_changes
),
turns AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT customer_id, (count(state) OVER in_order)::INTEGER AS version_no, state[1] AS tier,
       state[2] AS region, state[3] AS channel, valid_from,
       lead(valid_from) OVER in_order AS valid_to
FROM turns
WINDOW in_order AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
QUALIFY state IS NOT NULL
