SELECT product_id, product_name, category, number AS base_price
FROM $product_fields LEFT JOIN $readable_numbers ON text = base_price
WHERE coalesce(product_id, product_name, category, base_price) IS NOT NULL
