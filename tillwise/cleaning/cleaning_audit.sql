WITH filled_customers AS (SELECT * FROM $customer_fields WHERE concat(*COLUMNS(*)) <> ''),
filled_products AS (SELECT * FROM $product_fields WHERE concat(*COLUMNS(*)) <> ''),
filled_orders AS (SELECT * FROM $order_fields WHERE concat(*COLUMNS(*)) <> ''),
parsed AS $parsed_orders,
sizes (table_name, raw, filled, different, clean) AS (
    SELECT 'customers', (SELECT count(*) FROM raw_customers),
           (SELECT count(*) FROM filled_customers), count(*), count(*)
    FROM (SELECT DISTINCT * FROM filled_customers)
    UNION ALL
    SELECT 'products', (SELECT count(*) FROM raw_products), count(*), count(*), count(*)
    FROM filled_products
    UNION ALL
    SELECT 'orders', (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM filled_orders),
           count(*), count(customer_id || product_id)
    FROM parsed
),
figures AS (
    SELECT table_name, raw AS raw_rows, raw - filled AS blank_rows,
           filled - different AS duplicate_rows, clean AS clean_rows, raw - clean AS removed_rows
    FROM sizes
    UNION ALL BY NAME
    SELECT 'orders' AS table_name,
           count(*) FILTER (had_sentinel) AS sentinel_prices,
           count(*) FILTER (quantity IS NULL) AS null_quantities,
           count(*) FILTER (customer_id IS NULL) AS missing_customer,
           count(customer_id) FILTER (product_id IS NULL) AS missing_product
    FROM parsed
)
SELECT * FROM (UNPIVOT figures ON COLUMNS(* EXCLUDE table_name) INTO NAME metric VALUE value)
