SELECT order_id, COUNT(DISTINCT seller_id) AS sellers, COUNT(*) AS items
FROM order_items GROUP BY order_id HAVING COUNT(DISTINCT seller_id) > 3
