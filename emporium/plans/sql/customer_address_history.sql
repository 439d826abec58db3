WITH seen AS (
  SELECT c.*, o.order_purchase_timestamp AS bought_at,
         ROW_NUMBER() OVER (PARTITION BY c.customer_unique_id ORDER BY o.order_purchase_timestamp, c.customer_id) AS nth
  FROM (SELECT DISTINCT * FROM order_headers) o JOIN (SELECT DISTINCT * FROM customers) c ON o.customer_id = c.customer_id),
changes AS (
  SELECT a.* FROM seen a LEFT JOIN seen b ON a.customer_unique_id = b.customer_unique_id AND b.nth = a.nth - 1
  WHERE b.nth IS NULL OR a.customer_zip_code_prefix IS DISTINCT FROM b.customer_zip_code_prefix
     OR a.customer_city IS DISTINCT FROM b.customer_city OR a.customer_state IS DISTINCT FROM b.customer_state)
SELECT customer_unique_id, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version, customer_zip_code_prefix, customer_city,
       customer_state, bought_at AS valid_from, LEAD(bought_at) OVER w AS valid_to, LEAD(bought_at) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY customer_unique_id ORDER BY nth)
