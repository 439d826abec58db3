SELECT strftime(timezone('UTC', o.order_purchase_timestamp), '%Y%m') AS year_month,
       CAST(SUM(CAST(i.price AS DECIMAL(18,2))) AS DOUBLE) AS total_amount_sold
FROM (SELECT DISTINCT * FROM order_headers) o JOIN order_items i ON o.order_id = i.order_id
GROUP BY 1
