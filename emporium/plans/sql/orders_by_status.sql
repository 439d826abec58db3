SELECT order_status, COUNT(*) AS total_orders
FROM (SELECT DISTINCT * FROM order_headers)
GROUP BY order_status
