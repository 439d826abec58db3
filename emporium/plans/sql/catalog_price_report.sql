WITH p AS (
  SELECT *, list_transform(string_split(CASE WHEN json_valid(product_category_tree) AND json_type(product_category_tree) = 'ARRAY'
            THEN json_extract_string(product_category_tree, '$[0]') END, '>>'), lambda x: trim(x)) AS path FROM postings),
l AS (
  SELECT path[1] AS main_category, path[2] AS category, path[3] AS sub_category, product_id, discounted_price::DOUBLE AS price,
         CASE WHEN retail_price > 0 THEN 100 * (retail_price::DOUBLE - discounted_price::DOUBLE) / retail_price::DOUBLE END AS discount,
         CASE WHEN regexp_full_match(product_rating, '[0-9]+(\.[0-9]+)?') THEN product_rating::DOUBLE END AS rating
  FROM p)
SELECT (3 - bit_count(GROUPING(main_category, category, sub_category)))::INTEGER AS level, main_category, category, sub_category,
       COUNT(*) AS postings, COUNT(DISTINCT product_id) AS products, MEDIAN(price) AS median_price,
       AVG(discount) AS avg_discount_percent, COUNT(rating) AS rated_postings, AVG(rating) AS avg_rating
FROM l GROUP BY ROLLUP (main_category, category, sub_category)
