-- The processed judgements, and each different live result as if it were one.
-- uses: processed_judgements, processed_texts
SELECT false AS is_live, id, brand_no, relevance, product_title, search_term, product_description, brand
FROM processed_judgements
UNION ALL
SELECT true, r.result_id, NULL, NULL, t.text, s.text, d.text, b.text
FROM (SELECT DISTINCT * FROM search_results) r
LEFT JOIN product_descriptions p ON p.product_uid = r.product_uid
LEFT JOIN product_attributes a ON a.product_uid = r.product_uid AND a.name = 'MFG Brand Name'
JOIN processed_texts t ON t.raw IS NOT DISTINCT FROM r.product_title
JOIN processed_texts s ON s.raw IS NOT DISTINCT FROM r.search_term
JOIN processed_texts d ON d.raw IS NOT DISTINCT FROM p.product_description
JOIN processed_texts b ON b.raw IS NOT DISTINCT FROM a.value
