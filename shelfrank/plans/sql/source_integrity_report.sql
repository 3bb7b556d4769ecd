WITH judged AS (
    SELECT
        product_uid IN (SELECT product_uid FROM product_descriptions) AS described,
        (SELECT count(*) FROM product_attributes a WHERE a.product_uid = j.product_uid AND name = 'MFG Brand Name') AS brands
    FROM judgements j
)
SELECT 'no_description' AS finding, count(*) AS total FROM judged WHERE NOT described
UNION ALL SELECT 'no_brand', count(*) FROM judged WHERE brands = 0
UNION ALL SELECT 'several_brands', count(*) FROM judged WHERE brands > 1
UNION ALL SELECT 'extra_merged_rows', coalesce(sum(brands - 1), 0)::BIGINT FROM judged WHERE brands > 1
UNION ALL SELECT 'several_titles', count(*)
    FROM (SELECT product_uid FROM judgements GROUP BY product_uid HAVING count(DISTINCT product_title) > 1)
UNION ALL SELECT 'never_judged', count(*) FROM product_descriptions ANTI JOIN judgements USING (product_uid)
UNION ALL SELECT 'attribute_without_product', count(*) FROM product_attributes WHERE product_uid IS NULL
UNION ALL SELECT 'repeated_attribute', count(*) - count(DISTINCT (product_uid, name, value)) FROM product_attributes
