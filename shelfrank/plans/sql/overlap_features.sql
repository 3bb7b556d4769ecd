-- The lexical features of judged and of live pairs.
-- uses: processed_pairs
SELECT
    is_live, id, brand_no, relevance,
    len(search_words) AS word_len_of_search_term,
    len(regexp_extract_all(product_title, '[^ ]+')) AS word_len_of_title,
    len(regexp_extract_all(product_description, '[^ ]+')) AS word_len_of_description,
    len(regexp_extract_all(brand, '[^ ]+')) AS word_len_of_brand,
    if(phrase = '', 0, len(string_split(product_title, phrase)) - 1) AS query_in_title,
    if(phrase = '', 0, len(string_split(product_description, phrase)) - 1) AS query_in_description,
    len([word FOR word IN search_words IF contains(product_title, word)]) AS word_in_title,
    len([word FOR word IN search_words IF contains(product_description, word)]) AS word_in_description,
    word_len_of_title / nullif(word_len_of_search_term, 0) AS query_title_len_prop,
    word_len_of_description / nullif(word_len_of_search_term, 0) AS query_desc_len_prop,
    word_in_title / nullif(word_len_of_search_term, 0) AS ratio_title,
    word_in_description / nullif(word_len_of_search_term, 0) AS ratio_description,
    len([word FOR word IN search_words IF contains(brand, word)]) AS word_in_brand,
    word_in_brand / nullif(word_len_of_brand, 0) AS ratio_brand
FROM (SELECT *, trim(search_term) AS phrase, regexp_extract_all(search_term, '[^ ]+') AS search_words FROM processed_pairs)
