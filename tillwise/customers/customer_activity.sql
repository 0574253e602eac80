SELECT * REPLACE (total_spent::DOUBLE AS total_spent) FROM $customer_totals
