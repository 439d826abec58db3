WITH i AS (SELECT order_id, SUM(price::DECIMAL(28,10)) AS spent FROM order_items GROUP BY 1),
b AS (
  SELECT customer_unique_id, MAX(timezone('UTC', order_purchase_timestamp))::DATE AS latest, COUNT(*) AS orders,
         COALESCE(ROUND(SUM(spent), 2), 0)::DECIMAL(18,2) AS spending
  FROM (SELECT DISTINCT * FROM order_headers) o JOIN (SELECT DISTINCT * FROM customers) c ON o.customer_id = c.customer_id
  LEFT JOIN i ON o.order_id = i.order_id GROUP BY 1)
SELECT customer_unique_id, date_diff('day', latest, MAX(latest) OVER ())::INTEGER AS days_since_last_order, orders, spending,
       (1 + 5 * (rank() OVER (ORDER BY latest) - 1) // COUNT(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // COUNT(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spending) - 1) // COUNT(*) OVER ())::INTEGER AS spending_score
FROM b
