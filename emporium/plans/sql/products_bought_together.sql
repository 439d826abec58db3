WITH lines AS (SELECT DISTINCT order_id, product_id FROM order_items),
     n AS (SELECT product_id, COUNT(*) AS orders FROM lines GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together,
       ANY_VALUE(na.orders) AS orders_a, ANY_VALUE(nb.orders) AS orders_b,
       COUNT(*)::DOUBLE * (SELECT COUNT(DISTINCT order_id) FROM order_items)
         / (ANY_VALUE(na.orders)::DOUBLE * ANY_VALUE(nb.orders)) AS lift
FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id
GROUP BY 1, 2
