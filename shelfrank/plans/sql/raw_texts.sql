-- Every different text in the source tables.
SELECT DISTINCT raw
FROM (
    SELECT unnest([product_title, search_term]) AS raw FROM judgements
    UNION ALL SELECT unnest([product_title, search_term]) FROM search_results
    UNION ALL SELECT product_description FROM product_descriptions
    UNION ALL SELECT product_description FROM description_updates
    UNION ALL SELECT value FROM product_attributes
    UNION ALL SELECT corrected_term FROM spelling_fixes
)
WHERE raw IS NOT NULL
