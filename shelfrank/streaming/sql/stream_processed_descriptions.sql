-- uses: upsert_descriptions, processed_texts
SELECT product_uid, text AS processed_text, update_id
FROM upsert_descriptions JOIN processed_texts ON raw IS NOT DISTINCT FROM product_description
