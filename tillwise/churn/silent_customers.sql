SELECT customer_id, full_name, email, tier, region, channel, total_orders,
       total_spent, last_order_date, days_since_order, first_order_date,
       CASE
           WHEN days_since_order > 365 AND total_orders >= 3 AND total_spent > 10000
               THEN 'High Value Churned'
           WHEN days_since_order > 180 AND total_orders >= 2 THEN 'At Risk'
           ELSE 'Slipping Away'
       END AS churn_status
FROM $customer_totals JOIN shop_customers USING (customer_id)
WHERE days_since_order > 90
