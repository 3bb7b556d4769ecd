-- uses: processed_judgements
SELECT
    id, brand_no,
    unnest(['title', 'description', 'search_term', 'brand']) AS field,
    regexp_extract_all(unnest([product_title, product_description, search_term, brand]), '[^ ]+') AS words
FROM processed_judgements
