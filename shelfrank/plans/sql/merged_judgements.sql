SELECT
    j.id,
    row_number() OVER (PARTITION BY j.id ORDER BY a.value NULLS LAST)::INTEGER AS brand_no,
    j.product_uid, j.product_title, j.search_term, j.relevance, d.product_description, a.value AS brand
FROM judgements j
LEFT JOIN product_descriptions d ON d.product_uid = j.product_uid
LEFT JOIN product_attributes a ON a.product_uid = j.product_uid AND a.name = 'MFG Brand Name'
