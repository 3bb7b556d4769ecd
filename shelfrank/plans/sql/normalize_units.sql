-- uses: texts_with_units
SELECT a.product_uid, a.name, a.value, u.text AS normalized
FROM product_attributes a LEFT JOIN texts_with_units u ON u.raw = a.value
