SELECT 'unique_id' AS column_name, COUNT(DISTINCT unique_id) AS distinct_values FROM postings
UNION ALL
SELECT 'crawl_timestamp' AS column_name, COUNT(DISTINCT crawl_timestamp) AS distinct_values FROM postings
UNION ALL
SELECT 'product_url' AS column_name, COUNT(DISTINCT product_url) AS distinct_values FROM postings
UNION ALL
SELECT 'product_name' AS column_name, COUNT(DISTINCT product_name) AS distinct_values FROM postings
UNION ALL
SELECT 'product_category_tree' AS column_name, COUNT(DISTINCT product_category_tree) AS distinct_values FROM postings
UNION ALL
SELECT 'product_id' AS column_name, COUNT(DISTINCT product_id) AS distinct_values FROM postings
UNION ALL
SELECT 'retail_price' AS column_name, COUNT(DISTINCT retail_price) AS distinct_values FROM postings
UNION ALL
SELECT 'discounted_price' AS column_name, COUNT(DISTINCT discounted_price) AS distinct_values FROM postings
UNION ALL
SELECT 'image' AS column_name, COUNT(DISTINCT image) AS distinct_values FROM postings
UNION ALL
SELECT 'is_fk_advantage_product' AS column_name, COUNT(DISTINCT is_fk_advantage_product) AS distinct_values FROM postings
UNION ALL
SELECT 'description' AS column_name, COUNT(DISTINCT description) AS distinct_values FROM postings
UNION ALL
SELECT 'product_rating' AS column_name, COUNT(DISTINCT product_rating) AS distinct_values FROM postings
UNION ALL
SELECT 'overall_rating' AS column_name, COUNT(DISTINCT overall_rating) AS distinct_values FROM postings
UNION ALL
SELECT 'brand' AS column_name, COUNT(DISTINCT brand) AS distinct_values FROM postings
UNION ALL
SELECT 'product_specifications' AS column_name, COUNT(DISTINCT product_specifications) AS distinct_values FROM postings
