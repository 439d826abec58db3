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
SELECT r.review_id, r.order_id, o.customer_id, s.order_status_id,
       d1.date_id AS review_creation_date_id, d2.date_id AS review_answer_timestamp_id,
       CAST(r.review_score AS DOUBLE) AS review_score, r.review_comment_title, r.review_comment_message
FROM order_reviews r
JOIN o ON r.order_id = o.order_id
JOIN s ON o.order_status = s.order_status
JOIN d d1 ON d1.ts = date_trunc('second', r.review_creation_date)
JOIN d d2 ON d2.ts = date_trunc('second', r.review_answer_timestamp)
