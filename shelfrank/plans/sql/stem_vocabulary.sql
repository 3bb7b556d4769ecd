-- uses: text_tokens, porter_stems
SELECT token, stem, count(*) AS occurrences
FROM product_descriptions JOIN text_tokens ON source = product_description JOIN porter_stems USING (token)
GROUP BY token, stem
