SELECT * REPLACE (total_spent::DOUBLE AS total_spent)
FROM $silent_customers s
ORDER BY s.total_spent DESC, days_since_order DESC, customer_id
