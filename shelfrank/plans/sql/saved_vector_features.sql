-- uses: pooled_text_vectors
WITH cosines AS (
    SELECT id, brand_no, p.field, coalesce(
        list_dot_product(s.embedding, p.embedding)
        / nullif(sqrt(list_dot_product(s.embedding, s.embedding) * list_dot_product(p.embedding, p.embedding)), 0),
        0
    ) AS cosine
    FROM pooled_text_vectors s JOIN pooled_text_vectors p USING (id, brand_no)
    WHERE s.field = 'search_term'
)
SELECT
    id, brand_no, relevance,
    max(cosine) FILTER (field = 'title') AS sim_term_title,
    max(cosine) FILTER (field = 'description') AS sim_term_desc,
    max(cosine) FILTER (field = 'brand') AS sim_term_brand,
    max(cosine) FILTER (field = 'combined') AS sim_term_combined
FROM cosines JOIN judgements USING (id)
GROUP BY id, brand_no, relevance
