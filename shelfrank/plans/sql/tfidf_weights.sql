-- uses: field_documents, text_terms, idf_vocabulary
SELECT
    id, brand_no, field, term, term_count,
    term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY id, brand_no, field)) AS weight
FROM field_documents JOIN text_terms USING (text) JOIN idf_vocabulary USING (field, term)
