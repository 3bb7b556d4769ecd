-- uses: embedding_corpus
WITH occurrences AS (
    SELECT *, word IN (SELECT word FROM saved_word_vectors) AS known
    FROM (SELECT id, brand_no, field, unnest(words) AS word FROM embedding_corpus)
)
SELECT
    field,
    count(word) AS word_count,
    count(word) FILTER (known) AS known_count,
    count(DISTINCT word) AS distinct_words,
    count(DISTINCT word) FILTER (NOT known) AS distinct_unknown,
    (SELECT count(*) // 4 FROM embedding_corpus) - count(DISTINCT (id, brand_no)) FILTER (known) AS uncovered_texts,
    known_count / nullif(word_count, 0) AS coverage
FROM (SELECT unnest(['title', 'description', 'search_term', 'brand']) AS field) LEFT JOIN occurrences USING (field)
GROUP BY field
