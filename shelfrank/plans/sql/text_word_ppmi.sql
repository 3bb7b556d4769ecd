-- uses: repeated_corpus_words
SELECT *, greatest(0, ln(
    word_count * sum(word_count) OVER ()
    / (sum(word_count) OVER (PARTITION BY id, brand_no, field) * sum(word_count) OVER (PARTITION BY word))
)) AS ppmi
FROM (SELECT id, brand_no, field, word, count(*) AS word_count FROM repeated_corpus_words GROUP BY ALL)
