SELECT order_id, COUNT(*) AS total_orders FROM order_items GROUP BY 1
