-- uses: processed_judgements, text_terms, idf_vocabulary, tfidf_weights
WITH cosines AS (
    SELECT p.id, p.brand_no, v.field, sum(t.term_count * v.idf * w.weight) / sqrt(sum((t.term_count * v.idf) ** 2)) AS cosine
    FROM processed_judgements p
    JOIN text_terms t ON t.text = p.search_term
    JOIN idf_vocabulary v ON v.term = t.term
    LEFT JOIN tfidf_weights w ON w.id = p.id AND w.brand_no = p.brand_no AND w.field = v.field AND w.term = t.term
    GROUP BY ALL
)
SELECT
    id, brand_no,
    coalesce(max(cosine) FILTER (field = 'title'), 0) AS cos_title,
    coalesce(max(cosine) FILTER (field = 'description_brand'), 0) AS cos_description
FROM processed_judgements LEFT JOIN cosines USING (id, brand_no)
GROUP BY id, brand_no
