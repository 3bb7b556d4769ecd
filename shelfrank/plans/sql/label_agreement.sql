-- uses: processed_texts
SELECT
    text AS search_term, product_uid,
    count(*) AS judgement_count,
    avg(relevance) AS mean_relevance,
    min(relevance) AS min_relevance,
    max(relevance) AS max_relevance,
    max(relevance) - min(relevance) AS spread
FROM judgements j JOIN processed_texts ON raw IS NOT DISTINCT FROM j.search_term
GROUP BY text, product_uid
HAVING count(*) > 1
