WITH risk AS $churn_risk
SELECT format('₱{:.2f}M', round_even(total_revenue / 10000, 0) / 100) AS revenue_card,
       active_customers,
       format('{:,}', total_orders) AS orders_card,
       format('₱{:,}', round_even(avg_order_value, 0)::BIGINT) AS avg_order_card,
       (SELECT count(*) FROM risk) AS silent_customers,
       (SELECT count(*) FROM risk WHERE churn_status = 'High Value Churned') AS high_value_churned,
       ARRAY(SELECT DISTINCT rfm_segment FROM $scored_customers ORDER BY 1) AS segment_choices,
       ARRAY(SELECT DISTINCT churn_status FROM risk ORDER BY 1) AS status_choices
FROM $sales_kpis
