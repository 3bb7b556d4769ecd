-- The stem of each token by Porter's steps 1a to 5b. Y is a y that acts as a consonant.
-- uses: text_tokens
WITH marked AS (
    SELECT token, regexp_replace(token, '(^|[aeiouy])y', '\1Y', 'g') AS w FROM (SELECT DISTINCT token FROM text_tokens)
), step_1a AS (
    SELECT token, CASE
        WHEN w LIKE '%sses' OR w LIKE '%ies' THEN left(w, -2)
        WHEN w LIKE '%s' AND w NOT LIKE '%ss' THEN left(w, -1)
        ELSE w
    END AS w
    FROM marked
), step_1b AS (
    SELECT token, CASE
        WHEN w LIKE '%eed' THEN if(measure > 0, left(w, -1), w)
        WHEN stem = w OR NOT regexp_matches(stem, '[aeiouy]') THEN w
        WHEN regexp_matches(stem, '(at|bl|iz)$') THEN stem || 'e'
        WHEN stem[-1] = stem[-2] AND regexp_matches(stem, '[^aeiouylsz]$') THEN left(stem, -1)
        WHEN measure = 1 AND regexp_matches(stem, '[^aeiouy][aeiouy][^aeiouywxY]$') THEN stem || 'e'
        ELSE stem
    END AS w
    FROM (
        SELECT *, regexp_replace(w, '(eed|ed|ing)$', '') AS stem, len(regexp_extract_all(stem, '[aeiouy][^aeiouy]')) AS measure
        FROM step_1a
    )
), step_1c AS (
    SELECT token, regexp_replace(w, '([aeiouy].*)[yY]$', '\1i') AS w FROM step_1b
), suffixes (step, suffix, replacement) AS (
    VALUES
        (2, 'ational', 'ate'), (2, 'tional', 'tion'), (2, 'enci', 'ence'), (2, 'anci', 'ance'), (2, 'izer', 'ize'),
        (2, 'abli', 'able'), (2, 'alli', 'al'), (2, 'entli', 'ent'), (2, 'eli', 'e'), (2, 'ousli', 'ous'),
        (2, 'ization', 'ize'), (2, 'ation', 'ate'), (2, 'ator', 'ate'), (2, 'alism', 'al'), (2, 'iveness', 'ive'),
        (2, 'fulness', 'ful'), (2, 'ousness', 'ous'), (2, 'aliti', 'al'), (2, 'iviti', 'ive'), (2, 'biliti', 'ble'),
        (3, 'icate', 'ic'), (3, 'ative', ''), (3, 'alize', 'al'), (3, 'iciti', 'ic'), (3, 'ical', 'ic'),
        (3, 'ful', ''), (3, 'ness', '')
), step_2 AS (
    SELECT token, if(regexp_matches(left(w, -length(suffix)), '[aeiouy][^aeiouy]'), left(w, -length(suffix)) || replacement, w) AS w
    FROM step_1c LEFT JOIN suffixes ON step = 2 AND ends_with(w, suffix)
    QUALIFY row_number() OVER (PARTITION BY token ORDER BY length(suffix) DESC) = 1
), step_3 AS (
    SELECT token, if(regexp_matches(left(w, -length(suffix)), '[aeiouy][^aeiouy]'), left(w, -length(suffix)) || replacement, w) AS w
    FROM step_2 LEFT JOIN suffixes ON step = 3 AND ends_with(w, suffix)
), step_4 AS (
    SELECT token, if(len(regexp_extract_all(stem, '[aeiouy][^aeiouy]')) > 1, stem, w) AS w
    FROM (
        SELECT *, regexp_replace(w, '(?:al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|([st])ion|ou|ism|ate|iti|ous|ive|ize)$', '\1') AS stem
        FROM step_3
    )
), step_5a AS (
    SELECT token, if(measure > 1 OR measure = 1 AND NOT regexp_matches(stem, '[^aeiouy][aeiouy][^aeiouywxY]$'), stem, w) AS w
    FROM (
        SELECT *, regexp_replace(w, 'e$', '') AS stem, len(regexp_extract_all(stem, '[aeiouy][^aeiouy]')) AS measure
        FROM step_4
    )
), step_5b AS (
    SELECT token, if(w LIKE '%ll' AND len(regexp_extract_all(w, '[aeiouy][^aeiouy]')) > 1, left(w, -1), w) AS w
    FROM step_5a
)
SELECT token, if(length(token) < 3, token, lower(w)) AS stem FROM step_5b
