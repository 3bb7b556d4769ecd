-- uses: processed_texts
SELECT j.id, p.raw AS corrected_term, p.raw IS DISTINCT FROM j.search_term AS was_changed, p.text AS processed_term
FROM judgements j
LEFT JOIN spelling_fixes f USING (search_term)
JOIN processed_texts p ON p.raw IS NOT DISTINCT FROM coalesce(f.corrected_term, j.search_term)
