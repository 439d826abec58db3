SELECT payment_installments, COUNT(*) AS total_orders FROM order_payments GROUP BY 1
