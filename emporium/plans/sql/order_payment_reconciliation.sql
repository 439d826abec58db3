WITH i AS (SELECT order_id, ROUND(SUM(COALESCE(price, 0)::DECIMAL(28,10) + COALESCE(freight_value, 0)::DECIMAL(28,10)), 2) AS charged
           FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
p AS (SELECT order_id, COALESCE(ROUND(SUM(payment_value::DECIMAL(28,10)), 2), 0) AS paid FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
o AS (SELECT DISTINCT order_id, order_status, TRUE AS known FROM order_headers),
k AS (SELECT order_id FROM i UNION SELECT order_id FROM p UNION SELECT order_id FROM o),
j AS (
  SELECT k.order_id, order_status, known, i.order_id IS NOT NULL OR charged IS NOT NULL AS has_items, paid IS NOT NULL AS has_payments,
         COALESCE(charged, 0)::DECIMAL(18,2) AS charged, COALESCE(paid, 0)::DECIMAL(18,2) AS paid
  FROM k LEFT JOIN o ON k.order_id IS NOT DISTINCT FROM o.order_id
  LEFT JOIN i ON k.order_id IS NOT DISTINCT FROM i.order_id LEFT JOIN p ON k.order_id IS NOT DISTINCT FROM p.order_id)
SELECT order_id, order_status, charged, paid, paid - charged AS difference,
       CASE WHEN known IS NULL THEN 'no order' WHEN NOT has_items THEN 'no items' WHEN NOT has_payments THEN 'not paid'
            WHEN paid = charged THEN 'settled' WHEN paid < charged THEN 'underpaid' ELSE 'overpaid' END AS outcome
FROM j
