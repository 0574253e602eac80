SELECT customer_id, followup_day, email, first_day AS first_order_date,
       first_day + followup_day AS due_date, coalesce(second_day <= due_date, false) AS came_back
FROM (SELECT *, unnest([7, 14, 30]) AS followup_day FROM $first_two_purchases)
JOIN shop_customers USING (customer_id)
