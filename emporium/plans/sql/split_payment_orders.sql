SELECT order_id, COUNT(*) AS cnt FROM order_payments GROUP BY 1 HAVING COUNT(*) > 2
