-- uses: merged_judgements, processed_texts
SELECT
    m.id, m.brand_no, m.product_uid, t.text AS product_title, s.text AS search_term, m.relevance,
    d.text AS product_description, b.text AS brand
FROM merged_judgements m
JOIN processed_texts t ON t.raw IS NOT DISTINCT FROM m.product_title
JOIN processed_texts s ON s.raw IS NOT DISTINCT FROM m.search_term
JOIN processed_texts d ON d.raw IS NOT DISTINCT FROM m.product_description
JOIN processed_texts b ON b.raw IS NOT DISTINCT FROM m.brand
