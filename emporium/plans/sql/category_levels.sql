WITH p AS (
  SELECT unique_id, list_transform(string_split(CASE WHEN json_valid(product_category_tree) AND json_type(product_category_tree) = 'ARRAY'
            THEN json_extract_string(product_category_tree, '$[0]') END, '>>'), lambda x: trim(x)) AS path FROM postings),
l AS (SELECT unique_id, path[1] AS main_category, path[2] AS category, path[3] AS sub_category FROM p)
SELECT unique_id, main_category, category, sub_category,
       CAST(dense_rank() OVER (ORDER BY main_category NULLS FIRST) AS INTEGER) AS main_category_id,
       CAST(dense_rank() OVER (ORDER BY category NULLS FIRST) AS INTEGER) AS category_id,
       CAST(dense_rank() OVER (ORDER BY sub_category NULLS FIRST) AS INTEGER) AS sub_category_id
FROM l
