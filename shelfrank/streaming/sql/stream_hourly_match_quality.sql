-- uses: processed_texts
WITH results AS (
    SELECT
        to_timestamp(floor(epoch_us(r.shown_at) / 3600000000) * 3600) AS hour_start,
        r.search_id,
        regexp_extract_all(s.text, '[^ ]+') AS search_words,
        len([word FOR word IN search_words IF contains(t.text, word)]) AS word_in_title
    FROM (SELECT DISTINCT * FROM search_results WHERE shown_at IS NOT NULL) r
    JOIN processed_texts s ON s.raw IS NOT DISTINCT FROM r.search_term
    JOIN processed_texts t ON t.raw IS NOT DISTINCT FROM r.product_title
)
SELECT
    hour_start,
    count(*) AS result_count,
    count(DISTINCT search_id) AS search_count,
    count(*) FILTER (word_in_title = 0) AS no_match_count,
    avg(word_in_title / nullif(len(search_words), 0)) AS mean_ratio_title
FROM results
GROUP BY hour_start
