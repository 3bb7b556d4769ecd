WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines, count(*) AS copies, row_number() OVER () AS document
    FROM documents
    GROUP BY doc_id, lines
), lines AS (
    SELECT document, unnest(lines) AS line, generate_subscripts(lines, 1) AS position
    FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT document) OVER (PARTITION BY key) >= 10 AS is_dropped
    FROM keyed
), reports AS (
    SELECT
        document,
        count(*) AS n_lines,
        count(*) FILTER (is_dropped) AS n_dropped,
        sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT is_dropped), '')) AS kept_sha256
    FROM judged
    GROUP BY document
)
SELECT doc_id, n_lines, n_dropped, kept_sha256
FROM (SELECT doc_id, document, unnest(range(copies)) FROM split) JOIN reports USING (document)
