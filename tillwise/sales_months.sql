SELECT unnest(generate_series(
    date_trunc('month', min(order_date))::TIMESTAMP, max(order_date)::TIMESTAMP, INTERVAL 1 MONTH
))::DATE AS month
FROM $dated_sales
