-- How often each token and each pair of neighbouring tokens occurs in each processed text.
-- uses: processed_texts, field_documents
WITH texts AS (
    SELECT text FROM processed_texts UNION SELECT text FROM field_documents
), runs AS (
    SELECT text, unnest(found) AS token, generate_subscripts(found, 1) AS position
    FROM (SELECT text, regexp_extract_all(text, '[a-z0-9]{2,}') AS found FROM texts)
), neighbours AS (
    SELECT text, token, token || ' ' || lead(token) OVER (PARTITION BY text ORDER BY position) AS pair
    FROM runs
    WHERE token NOT IN (SELECT word FROM stop_words)
)
SELECT text, term, count(*) AS term_count
FROM (SELECT text, unnest([token, pair]) AS term FROM neighbours)
WHERE term IS NOT NULL
GROUP BY text, term
