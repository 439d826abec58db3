SELECT CAST(AVG(len(string_split(CASE WHEN json_valid(product_category_tree) AND json_type(product_category_tree) = 'ARRAY'
            THEN json_extract_string(product_category_tree, '$[0]') END, ' >> '))) AS DOUBLE) AS avg_depth FROM postings
