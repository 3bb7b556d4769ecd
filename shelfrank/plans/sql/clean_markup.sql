-- uses: texts_without_markup
SELECT product_uid, cleaned
FROM product_descriptions LEFT JOIN texts_without_markup ON source = product_description
