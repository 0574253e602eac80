WITH fields AS (SELECT *, concat(*COLUMNS(*)) = '' AS is_blank FROM $order_fields)
SELECT * EXCLUDE is_blank, CASE
    WHEN is_blank THEN 'blank'
    WHEN row_number() OVER (PARTITION BY fields) > 1 THEN 'duplicate'
    WHEN customer_id IS NULL THEN 'no_customer'
    WHEN product_id IS NULL THEN 'no_product'
END AS reason
FROM fields
QUALIFY reason IS NOT NULL
