WITH p AS (
  SELECT unique_id, list_transform(string_split(CASE WHEN json_valid(product_category_tree) AND json_type(product_category_tree) = 'ARRAY'
            THEN json_extract_string(product_category_tree, '$[0]') END, '>>'), lambda x: trim(x)) AS path FROM postings),
links AS (
  SELECT DISTINCT * FROM (
    SELECT 'main_category' AS level, unique_id, path[1] AS name FROM p
    UNION ALL SELECT 'category', unique_id, path[2] FROM p
    UNION ALL SELECT 'sub_category', unique_id, path[3] FROM p
    UNION ALL SELECT 'sub_category', unique_id, path[4] FROM p))
SELECT level, CAST(dense_rank() OVER (PARTITION BY level ORDER BY name NULLS FIRST) AS INTEGER) AS level_id,
       unique_id, name
FROM links
