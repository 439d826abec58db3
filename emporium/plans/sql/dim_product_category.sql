SELECT p.product_id, p.product_category_name, n.product_category_name_english
FROM products p LEFT JOIN category_names n ON p.product_category_name = n.product_category_name
