-- uses: processed_texts
SELECT text AS search_term, count(DISTINCT search_id) AS search_count
FROM search_results r JOIN processed_texts ON raw = r.search_term
GROUP BY text
QUALIFY search_count >= 0.0015 * sum(search_count) OVER ()
