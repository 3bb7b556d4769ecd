-- uses: texts_without_markup
SELECT product_uid, (without_scraps)
    .regexp_replace('<[^\n]+?>', '', 'g')
    .regexp_replace('[ &<>()_,;:!?+^~@#$]+', ' ', 'g')
    .regexp_replace('(?:''s)+($|[^\pL\pN])', '\1', 'g')
    .regexp_replace('[''"]', '', 'g')
    .replace('-', ' ')
    .regexp_replace(' ?\[[^\n]+?\]', '', 'g')
    .regexp_replace('size [0-9]+\.?[0-9]+($|[^\pL\pN])', '\1', 'g') AS cleaned
FROM product_descriptions LEFT JOIN texts_without_markup ON source = product_description
