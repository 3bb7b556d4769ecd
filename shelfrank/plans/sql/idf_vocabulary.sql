-- uses: field_documents, text_terms, processed_judgements
SELECT field, term, count(*) AS document_count, ln((1 + (SELECT count(*) FROM processed_judgements)) / (1 + count(*))) + 1 AS idf
FROM field_documents JOIN text_terms USING (text)
GROUP BY field, term
