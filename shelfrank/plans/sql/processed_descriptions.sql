-- uses: processed_texts
SELECT product_uid, text AS processed_text, len(regexp_extract_all(text, '[^ ]+')) AS word_count
FROM product_descriptions JOIN processed_texts ON raw IS NOT DISTINCT FROM product_description
