-- The tokens of each raw or cleaned text, lower-cased and with other characters blanked.
-- uses: texts_without_markup
SELECT source, position, regexp_replace(piece, '[^a-z0-9./-]', ' ', 'g') AS token
FROM (
    SELECT source, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS position
    FROM (
        SELECT
            source,
            regexp_extract_all(lower(replace(source, 'İ', 'i' || chr(775))), '[^\t-\r\x1c-\x1f\x85\pZ]+') AS pieces
        FROM (SELECT DISTINCT unnest([source, cleaned]) AS source FROM texts_without_markup)
    )
)
