WITH sold AS (
    SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS first_day
    FROM $dated_sales JOIN shop_products USING (product_id)
),
starts AS (
    SELECT DISTINCT customer_id, category FROM sold
    WHERE order_date = first_day AND first_day + 90 < DATE '2024-10-01'
),
comebacks AS (
    SELECT customer_id, sum(revenue) AS spend FROM sold
    WHERE order_date > first_day AND order_date <= first_day + 90
    GROUP BY customer_id
)
SELECT category, count(*) AS new_customers, count(spend) AS came_back,
       (2000 * came_back + new_customers) // (2 * new_customers) / 10 AS comeback_pct,
       coalesce(sum(spend), 0)::DOUBLE / new_customers AS avg_later_spend
FROM starts LEFT JOIN comebacks USING (customer_id)
GROUP BY category
