WITH orders AS (SELECT DISTINCT order_id, order_status FROM order_headers),
lines AS (
  SELECT 'fact_orders' AS fact_table, order_id, order_item_id AS line_id, shipping_limit_date IS NULL AS no_time FROM order_items
  UNION ALL SELECT 'fact_payments', order_id, payment_sequential::VARCHAR, FALSE FROM order_payments
  UNION ALL SELECT 'fact_reviews', order_id, review_id, review_creation_date IS NULL OR review_answer_timestamp IS NULL FROM order_reviews)
SELECT fact_table, l.order_id, line_id,
       CASE WHEN o.order_id IS NULL THEN 'no order' WHEN order_status IS NULL THEN 'no status' ELSE 'no time' END AS reason
FROM lines l LEFT JOIN orders o ON l.order_id = o.order_id WHERE o.order_id IS NULL OR order_status IS NULL OR no_time
