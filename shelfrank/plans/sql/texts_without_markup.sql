-- Each text, raw or with its units rewritten, without entities and tag scraps, and fully cleaned.
-- uses: texts_with_units
SELECT
    source,
    (source)
        .replace('$', ' ').replace('?', ' ').replace('&nbsp;', ' ').replace('&amp;', '&').replace('&#39;', '''')
        .replace('/>/Agt/>', '').replace('</a<gt/', '').replace('gt/>', '').replace('/>', '').replace('<br', '')
        AS without_scraps,
    (without_scraps)
        .replace('''s\b', '').replace('['']+', '').replace('["]+', '').replace('-', ' ').replace('+', ' ')
        AS cleaned
FROM (SELECT DISTINCT unnest([raw, text]) AS source FROM texts_with_units)
