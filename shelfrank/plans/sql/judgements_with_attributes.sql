SELECT
    j.id,
    row_number() OVER (PARTITION BY j.id ORDER BY a.name NULLS LAST, a.value NULLS LAST)::INTEGER AS attribute_no,
    j.product_uid, j.product_title, j.search_term, j.relevance, d.product_description, a.name, a.value
FROM judgements j
LEFT JOIN product_descriptions d ON d.product_uid = j.product_uid
LEFT JOIN product_attributes a ON a.product_uid = j.product_uid
