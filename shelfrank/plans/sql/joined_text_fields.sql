-- uses: processed_judgements
SELECT
    id, brand_no,
    search_term || chr(9) || product_title || chr(9) || product_description AS product_info,
    search_term || chr(9) || brand || chr(9) || product_title AS attr,
    product_description || ' ' || brand AS prod_desc_merge,
    product_title || product_description || brand AS combined
FROM processed_judgements
