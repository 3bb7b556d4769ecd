-- Each document's number of 5-word shingles, and the least doc_id that links of similarity 0.8 lead to.
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 4], ' ') AS shingle
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS start FROM words WHERE len(words) > 0)
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), common AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS overlap
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT common.doc_id, other_id
    FROM common JOIN sizes a ON a.doc_id = common.doc_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * overlap >= 80 * (a.size + b.size - overlap)
), reached AS (
    SELECT doc_id, doc_id AS reached_id FROM documents
    UNION
    SELECT reached.doc_id, other_id FROM reached JOIN links ON links.doc_id = reached_id
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached_id) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
