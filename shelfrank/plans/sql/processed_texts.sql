-- Each raw text after all processing.
-- uses: texts_with_units, texts_without_markup, text_tokens, porter_stems
SELECT u.raw, coalesce(string_agg(s.stem, ' ' ORDER BY t.position), '') AS text
FROM texts_with_units u
JOIN texts_without_markup m ON m.source = u.text
LEFT JOIN text_tokens t ON t.source = m.cleaned
LEFT JOIN porter_stems s USING (token)
GROUP BY u.raw
UNION ALL
SELECT NULL, 'null'
