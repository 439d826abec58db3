WITH n AS (
  SELECT DISTINCT list_transform(string_split(CASE WHEN json_valid(product_category_tree) AND json_type(product_category_tree) = 'ARRAY'
            THEN json_extract_string(product_category_tree, '$[0]') END, '>>'), lambda x: trim(x))[2] AS name FROM postings),
r AS (SELECT CAST(dense_rank() OVER (ORDER BY name NULLS FIRST) AS INTEGER) AS category_id, name FROM n)
SELECT CAST(category_id - 1 AS BIGINT) AS id, category_id, name FROM r
