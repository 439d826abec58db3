SELECT COUNT(*) FILTER (WHERE product_rating = overall_rating) AS similar_ratings FROM postings
