WITH fields AS (
    SELECT 'customers' AS table_name, *
    FROM $customer_fields UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products', *
    FROM $product_fields UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'orders', *
    FROM $order_fields UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
       count(*) AS row_count,
       count(*) - count(text) AS missing_values,
       count(DISTINCT text) AS distinct_values,
       max(length(text))::INTEGER AS max_length,
       count(text) - CASE
           WHEN column_name = 'signup_date' THEN count(day) FILTER (is_iso)
           WHEN column_name = 'order_date' THEN count(day)
           WHEN column_name IN ('base_price', 'quantity', 'unit_price', 'discount')
               THEN count(number)
       END AS unreadable_values
FROM fields LEFT JOIN $readable_dates USING (text) LEFT JOIN $readable_numbers USING (text)
GROUP BY table_name, column_name
