"""Test edit similarity, the similarity join and brand grouping against brute-force all-pairs comparison."""

import random
import re
import string
from collections import Counter
from fractions import Fraction
from functools import cache

import pyarrow as pa
import pytest
from shelfrank.operators.components import find_connected_components
from shelfrank.operators.similarity_join import (
    find_similar_pairs,
    find_segment_candidates,
)
from shelfrank.plans import cleaning, pair_features
from shelfrank.sources.reports import create_small_dataframe
from shelfrank.sources.schemas import ATTRIBUTES, DESCRIPTIONS, JUDGEMENTS
from shelfrank.sources.store import Scratch
from tests import naive
from tests.compare import assert_rows, defined
from tests.made_up import BRAND_ATTRIBUTE, read_rows

cached_edit_ratios = cache(naive.edit_ratios)
cached_window_lengths = cache(naive.window_lengths)


def test_title_similarity(spark, shop):
    expected = [
        (row_id, *cached_edit_ratios(query, title))
        for row_id, _, title, query, _ in read_rows(shop, JUDGEMENTS)
    ]
    assert_rows(
        pair_features.title_edit_similarity(spark, shop).toArrow(),
        expected,
        tolerance=0,
    )


def test_fuzzy_features_match_reference_exactly(spark, shop):
    expected = [
        (row["id"], row["brand_no"], row["relevance"])
        + sum(
            (
                cached_edit_ratios(row["search_term"], row[column])
                for column in ("product_title", "product_description", "brand")
            ),
            (),
        )
        for row in defined(shop, "processed_judgements").to_pylist()
    ]
    assert_rows(
        pair_features.fuzzy_features(spark, shop).toArrow(), expected, tolerance=0
    )


def test_best_passage_searches_entire_description(spark, shop):
    descriptions = dict(read_rows(shop, DESCRIPTIONS))
    lowercase_map = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    expected = []
    for row_id, product_uid, _, query, _ in read_rows(shop, JUDGEMENTS):
        text = descriptions.get(product_uid) or ""
        if query and len(text) >= len(query):
            lengths = cached_window_lengths(
                query.translate(lowercase_map), text.translate(lowercase_map)
            )
            start = int(lengths.argmax())
            max_length = int(lengths.max())
            expected.append(
                (
                    row_id,
                    start + 1,
                    text[start : start + len(query)],
                    max_length,
                    max_length / len(query),
                )
            )
    assert_rows(pair_features.best_description_passage(spark, shop).toArrow(), expected)


def generate_misspelt_words(seed):
    """Generate misspellings by applying random edits to base words of 1 to 200 characters."""
    base_rng = random.Random(0)
    edit_rng = random.Random(seed)
    words = set()
    for length in [*range(1, 34), 60, 200]:
        base_word = base_rng.choices("abcdefg", k=length)
        for _ in range(4):
            word = list(base_word)
            for _ in range(edit_rng.randint(0, 1 + length // 4)):
                position = edit_rng.randrange(len(word) + 1)
                word[position : position + edit_rng.randint(0, 1)] = edit_rng.choices(
                    "abcdefg", k=edit_rng.randint(0, 1)
                )
            words.add("".join(word))
    return sorted(words - {""})


def collect_fuzzy_matches(spark, words, weights, threshold):
    left_df = create_small_dataframe(spark, ((word,) for word in words), "word string")
    right_df = create_small_dataframe(
        spark, weights.items(), "partner string, weight long"
    )
    with Scratch(spark) as scratch:
        return find_similar_pairs(left_df, right_df, threshold, scratch).collect()


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(9, 10)])
def test_similarity_join_finds_best_match_per_word(spark, threshold):
    words = generate_misspelt_words(1)
    weights = {word: index % 2 for index, word in enumerate(generate_misspelt_words(2))}

    def select_best_matches(pairs):
        sorted_pairs = sorted(
            pairs, key=lambda pair: (-pair[3], -pair[2], pair[1]), reverse=True
        )
        return {
            pair[0]: tuple(pair) for pair in sorted_pairs if pair[3] >= float(threshold)
        }

    all_pairs = (
        (a, b, weight, naive.word_similarity(a, b))
        for a in words
        for b, weight in weights.items()
    )
    assert select_best_matches(
        collect_fuzzy_matches(spark, words, weights, threshold)
    ) == select_best_matches(all_pairs)


def test_similarity_join_preserves_connected_components_with_few_pairs(spark):
    near_duplicates = [
        f"ironvalesupply{letter}{suffix}"
        for letter in "abcdefghijklmnopqrstuvwxyz"
        for suffix in ("", "1")
    ]
    words = generate_misspelt_words(1) + near_duplicates
    edges = {
        (row.word, row.partner)
        for row in collect_fuzzy_matches(
            spark, words, dict.fromkeys(words, 1), Fraction(9, 10)
        )
    }
    components = naive.components(
        words, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert components == naive.components(
        words, lambda a, b: naive.word_similarity(a, b) >= 0.9
    )
    assert sum(word in near_duplicates for word, _ in edges) < 5 * len(near_duplicates)


def test_unrelated_long_words_produce_few_candidate_pairs(spark):
    rng = random.Random(0)
    left_df, right_df = (
        create_small_dataframe(
            spark,
            (
                ["".join(rng.choices(string.ascii_lowercase, k=20))]
                for _ in range(1_000)
            ),
            schema,
        )
        for schema in ("word string", "partner string")
    )
    with Scratch(spark) as scratch:
        assert (
            find_segment_candidates(left_df, right_df, Fraction(4, 5), scratch).count()
            < 500
        )


def test_connected_components_handle_path_and_star_graphs(spark):
    nodes = random.Random(3).sample(range(1_000), 160)
    path, star = nodes[:80], nodes[80:]
    edges = [
        *zip(path, path[1:]),
        *((star[0], node) for node in star),
        (path[1], path[0]),
    ]
    expected = [
        (node, min(component))
        for component in (path, star)
        for node in component
        if node != min(component)
    ]
    with Scratch(spark) as scratch:
        assert_rows(
            find_connected_components(
                create_small_dataframe(spark, edges, "a long, b long"), scratch
            ).toArrow(),
            expected,
        )


def test_spelling_suggestions(spark, shop):
    def count_document_frequencies(column_index):
        texts = (row[column_index] or "" for row in read_rows(shop, JUDGEMENTS))
        return Counter(
            word
            for text in texts
            for word in {token.lower() for token in re.findall("[A-Za-z]{4,}", text)}
        )

    title_counts = count_document_frequencies(2)
    query_counts = count_document_frequencies(3)
    expected = []
    for word in query_counts.keys() - title_counts.keys():
        best_match = min(
            title_counts,
            key=lambda other: (
                -naive.word_similarity(word, other),
                -title_counts[other],
                other,
            ),
        )
        if naive.word_similarity(word, best_match) >= 0.8:
            expected.append(
                (
                    word,
                    best_match,
                    naive.word_similarity(word, best_match),
                    query_counts[word],
                )
            )
    assert expected
    assert_rows(cleaning.spelling_suggestions(spark, shop).toArrow(), expected)


def test_brand_groups(spark, shop):
    counts = Counter(
        value
        for _, name, value in read_rows(shop, ATTRIBUTES)
        if name == BRAND_ATTRIBUTE and value is not None
    )
    normalized = {brand: re.sub("[^A-Za-z0-9]", "", brand).lower() for brand in counts}

    def are_similar(left, right):
        return (
            normalized[left]
            and normalized[right]
            and naive.word_similarity(normalized[left], normalized[right]) >= 0.9
        )

    expected = [
        (
            brand,
            counts[brand],
            min(group, key=lambda variant: (-counts[variant], variant)),
            len(group),
        )
        for group in naive.components(list(counts), are_similar)
        for brand in group
    ]
    assert_rows(cleaning.brand_variant_groups(spark, shop).toArrow(), expected)
