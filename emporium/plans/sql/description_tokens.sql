SELECT unique_id, list_transform(regexp_extract_all(description, '[A-Za-z0-9]+'), lambda t: lower(t)) AS tokens
FROM postings
