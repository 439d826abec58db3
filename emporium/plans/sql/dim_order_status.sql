SELECT order_status, CAST(row_number() OVER (ORDER BY order_status DESC NULLS LAST) AS INTEGER) AS order_status_id
FROM (SELECT DISTINCT order_status FROM order_headers)
