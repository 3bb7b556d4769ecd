-- uses: attribute_lexical_features
SELECT
    name,
    count(*) AS pair_count,
    count(*) FILTER (word_in_value > 0) AS matched_count,
    count(DISTINCT product_uid) AS product_count,
    avg(f.relevance) FILTER (word_in_value > 0) AS matched_relevance,
    avg(f.relevance) FILTER (word_in_value = 0) AS unmatched_relevance
FROM attribute_lexical_features f JOIN judgements USING (id)
WHERE name IS NOT NULL
GROUP BY name
