-- uses: repeated_corpus_words
WITH pairs AS (
    SELECT a.word, b.word AS context_word, count(*) AS pair_count
    FROM (SELECT *, position + unnest([-5, -4, -3, -2, -1, 1, 2, 3, 4, 5]) AS near FROM repeated_corpus_words) a
    JOIN repeated_corpus_words b ON b.id = a.id AND b.brand_no = a.brand_no AND b.field = a.field AND b.position = a.near
    GROUP BY ALL
)
SELECT *, greatest(0, ln(
    pair_count * sum(pair_count) OVER ()
    / (sum(pair_count) OVER (PARTITION BY word) * sum(pair_count) OVER (PARTITION BY context_word))
)) AS ppmi
FROM pairs
