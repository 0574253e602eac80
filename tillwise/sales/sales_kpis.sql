SELECT sum(revenue)::DOUBLE AS total_revenue,
       count(DISTINCT customer_id) AS active_customers,
       count(*) AS total_orders,
       ((200 * sum(revenue))::HUGEINT + sign(sum(revenue)) * count(*)) // (2 * count(*)) / 100
           AS avg_order_value
FROM $completed_orders
