SELECT DISTINCT customer_id, order_date FROM $dated_sales
