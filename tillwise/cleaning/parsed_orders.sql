WITH distinct_rows AS (SELECT DISTINCT * FROM $order_fields WHERE concat(*COLUMNS(*)) <> ''),
numbers AS $readable_numbers
SELECT r.order_id, d.day AS order_date, r.customer_id, r.product_id, q.number AS quantity,
       nullif(p.number, -999) AS unit_price, coalesce(x.number, 0) AS discount, r.status,
       p.number = -999 AS had_sentinel
FROM distinct_rows r
LEFT JOIN $readable_dates d ON d.text = r.order_date
LEFT JOIN numbers q ON q.text = r.quantity
LEFT JOIN numbers p ON p.text = r.unit_price
LEFT JOIN numbers x ON x.text = r.discount
