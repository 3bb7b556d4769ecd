-- The three texts of each processed row that get term weights.
-- uses: processed_judgements
SELECT
    id, brand_no,
    unnest(['title', 'search_term', 'description_brand']) AS field,
    unnest([product_title, search_term, product_description || ' ' || brand]) AS text
FROM processed_judgements
