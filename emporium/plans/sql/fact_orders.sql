WITH inst AS (
  SELECT date_trunc('second', x) AS ts FROM (
    SELECT unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                   order_delivered_customer_date, order_estimated_delivery_date]) AS x FROM order_headers
    UNION ALL SELECT shipping_limit_date FROM order_items
    UNION ALL SELECT unnest([review_creation_date, review_answer_timestamp]) FROM order_reviews)),
d AS (SELECT ts, CAST(dense_rank() OVER (ORDER BY ts NULLS FIRST) AS INTEGER) AS date_id
      FROM (SELECT DISTINCT ts FROM inst)),
s AS (SELECT order_status, CAST(row_number() OVER (ORDER BY order_status DESC NULLS LAST) AS INTEGER) AS order_status_id
      FROM (SELECT DISTINCT order_status FROM order_headers)),
o AS (SELECT DISTINCT * FROM order_headers WHERE order_status IS NOT NULL)
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, o.customer_id, s.order_status_id,
       d0.date_id AS shipping_limit_date_id,
       d1.date_id AS order_purchase_timestamp_id, d2.date_id AS order_approved_at_id,
       d3.date_id AS order_delivered_carrier_date_id, d4.date_id AS order_delivered_customer_date_id,
       d5.date_id AS order_estimated_delivery_date_id,
       i.price, i.freight_value
FROM order_items i
JOIN o ON i.order_id = o.order_id
JOIN s ON o.order_status = s.order_status
JOIN d d0 ON d0.ts = date_trunc('second', i.shipping_limit_date)
LEFT JOIN d d1 ON d1.ts = date_trunc('second', o.order_purchase_timestamp)
LEFT JOIN d d2 ON d2.ts = date_trunc('second', o.order_approved_at)
LEFT JOIN d d3 ON d3.ts = date_trunc('second', o.order_delivered_carrier_date)
LEFT JOIN d d4 ON d4.ts = date_trunc('second', o.order_delivered_customer_date)
LEFT JOIN d d5 ON d5.ts = date_trunc('second', o.order_estimated_delivery_date)
