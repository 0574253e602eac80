WITH last_bought AS (
    SELECT customer_id, first(category ORDER BY order_date DESC, revenue DESC, category) AS category
    FROM $dated_sales JOIN shop_products USING (product_id)
    WHERE category IS NOT NULL
    GROUP BY customer_id
)
SELECT customer_id, full_name, email, total_spent, last_order_date, category AS offer_category
FROM $churn_risk LEFT JOIN last_bought USING (customer_id)
WHERE churn_status = 'High Value Churned'
