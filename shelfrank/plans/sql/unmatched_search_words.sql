-- uses: processed_judgements
SELECT word, count(*) AS row_count, count(*) FILTER (missed) AS missed_count, avg(relevance) FILTER (missed) AS missed_relevance
FROM (
    SELECT *, NOT (contains(product_title, word) OR contains(product_description, word) OR contains(brand, word)) AS missed
    FROM (SELECT *, unnest(list_distinct(regexp_extract_all(search_term, '[^ ]+'))) AS word FROM processed_judgements)
)
GROUP BY word
HAVING missed_count > 0
