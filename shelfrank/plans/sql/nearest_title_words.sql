-- uses: processed_judgements
WITH usable AS (
    SELECT word, embedding::DOUBLE[] AS embedding FROM saved_word_vectors WHERE list_bool_or([x <> 0 FOR x IN embedding])
), pairs AS (
    SELECT s.word, t.word AS neighbour, list_cosine_similarity(s.embedding, t.embedding) AS similarity
    FROM usable s JOIN usable t ON s.word <> t.word
    WHERE s.word IN (SELECT unnest(regexp_extract_all(search_term, '[^ ]+')) FROM processed_judgements)
        AND t.word IN (SELECT unnest(regexp_extract_all(product_title, '[^ ]+')) FROM processed_judgements)
)
SELECT
    word,
    row_number() OVER (PARTITION BY word ORDER BY round(similarity, 9) DESC, neighbour)::INTEGER AS place,
    neighbour, similarity
FROM pairs
QUALIFY place <= 5
