-- uses: judgements_with_attributes, lexical_features, processed_texts
SELECT
    a.id, a.attribute_no, a.name, a.relevance,
    word_len_of_search_term, word_len_of_title, word_len_of_description,
    len(regexp_extract_all(v.text, '[^ ]+')) AS word_len_of_value,
    query_in_title, query_in_description, word_in_title, word_in_description,
    query_title_len_prop, query_desc_len_prop, ratio_title, ratio_description,
    len([word FOR word IN regexp_extract_all(s.text, '[^ ]+') IF contains(v.text, word)]) AS word_in_value
FROM judgements_with_attributes a
JOIN lexical_features f ON f.id = a.id AND f.brand_no = 1
JOIN processed_texts s ON s.raw IS NOT DISTINCT FROM a.search_term
JOIN processed_texts v ON v.raw IS NOT DISTINCT FROM a.value
