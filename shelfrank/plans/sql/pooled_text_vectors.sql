-- uses: processed_judgements
WITH row_texts AS (
    SELECT
        id, brand_no,
        unnest(['search_term', 'title', 'description', 'brand', 'combined']) AS field,
        unnest([search_term, product_title, product_description, brand, product_title || product_description || brand]) AS text
    FROM processed_judgements
), coordinates AS (
    SELECT word, axis, coalesce(x / nullif(sqrt(sum(x * x) OVER (PARTITION BY word)), 0), 0) AS x
    FROM (SELECT word, unnest(embedding)::DOUBLE AS x, generate_subscripts(embedding, 1) AS axis FROM saved_word_vectors)
), numbered AS (
    SELECT text, row_number() OVER (ORDER BY text) AS text_no FROM (SELECT DISTINCT text FROM row_texts)
), means AS (
    SELECT text_no, any_value(known) AS known, list(mean ORDER BY axis) AS mean
    FROM (
        SELECT text_no, axis, count(*) AS known, avg(x) AS mean
        FROM (SELECT text_no, unnest(regexp_extract_all(text, '[^ ]+')) AS word FROM numbered) JOIN coordinates USING (word)
        GROUP BY text_no, axis
    )
    GROUP BY text_no
)
SELECT id, brand_no, field, coalesce(known, 0) AS known_words, coalesce(mean, repeat([0::DOUBLE], 100)) AS embedding
FROM row_texts JOIN numbered USING (text) LEFT JOIN means USING (text_no)
