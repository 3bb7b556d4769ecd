-- Every occurrence of a word that occurs at least twice in the corpus, renumbered within its text.
-- uses: embedding_corpus
SELECT id, brand_no, field, word, row_number() OVER (PARTITION BY id, brand_no, field ORDER BY place) AS position
FROM (
    SELECT *
    FROM (SELECT id, brand_no, field, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM embedding_corpus)
    QUALIFY count(*) OVER (PARTITION BY word) > 1
)
