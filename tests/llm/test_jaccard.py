"""Test the Jaccard join against a brute-force comparison of all pairs."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from shelfrank.llm import jobs
from shelfrank.llm.definitions import definition
from shelfrank.llm.jaccard import (
    JaccardJoin,
    SimilarityConfig,
    deduplicate_by_component,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    replace_random_words,
    generate_text,
    read_rows,
    run_sql,
    create_documents_df,
    collect_row_counts,
    with_conflicting_columns,
)


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similarity_join(
    rows: list[tuple], similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[Counter, list[tuple]]:
    """Return counts of (doc_id, shingle count, component ID) rows and the pairs that meet the similarity threshold."""
    sets = [shingles(text, similarity.width) for _, text in rows]
    edges = []
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= similarity.percent * len(
            sets[a] | sets[b]
        ):
            edges.append((a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])))
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                for member in merged:
                    components[member] = merged
    component_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return Counter(zip((row[0] for row in rows), map(len, sets), component_ids)), edges


def generate_near_duplicates(count: int) -> list[tuple[int, str]]:
    """Generate overlapping, edited excerpts of two texts, so that many pairs are near the similarity threshold."""
    rng, rows = random.Random(1), []
    for i in range(count):
        words = generate_text(i % 2, 110).split(" ")
        start = rng.randrange(50)
        rows.append(
            (
                i,
                replace_random_words(
                    " ".join(words[start : start + rng.randint(45, 60)]), i % 40, i % 3
                ),
            )
        )
    return rows


def test_components_match_brute_force(spark, corpus):
    expected, _ = brute_force_similarity_join(
        read_rows(corpus, "documents", "doc_id", "text")
    )
    assert collect_row_counts(jobs.near_duplicate_groups(spark, corpus)) == expected


def test_components_match_sql_definition(spark, medium):
    expected = run_sql(medium, definition("near_duplicate_groups"))
    assert_same_rows(jobs.near_duplicate_groups(spark, medium).toArrow(), expected)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(width=2, percent=93, pivots=())]
)
def test_transitive_and_borderline_matches_with_large_scale_plans(
    spark, as_if_large, similarity
):
    rows = generate_near_duplicates(260)
    components, edges = brute_force_similarity_join(rows, similarity)
    join = JaccardJoin(create_documents_df(spark, rows), similarity)
    assert collect_row_counts(join.components()) == components

    set_ids = dict(join.copies().collect())
    set_edges = {
        (*sorted((set_ids[a], set_ids[b])), score) for a, b, score in edges if score < 1
    }
    assert all(set_ids[a] == set_ids[b] for a, b, score in edges if score == 1)
    assert collect_row_counts(join.links()) == Counter(set_edges)


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text("threshold", 104).split(" ")
    rows = [(1, " ".join(words)), (2, " ".join(words[:84])), (3, " ".join(words[21:]))]
    assert collect_row_counts(
        JaccardJoin(create_documents_df(spark, rows)).components()
    ) == Counter([(1, 100, 1), (2, 80, 1), (3, 79, 3)])


def test_comparisons_are_linear_for_large_near_duplicate_cluster(spark, monkeypatch):
    pair_counts = []
    original_linked = JaccardJoin._linked
    monkeypatch.setattr(
        JaccardJoin,
        "_linked",
        lambda join, pairs_df: pair_counts.append(pairs_df.count())
        or original_linked(join, pairs_df),
    )
    rows = [
        (i, replace_random_words(generate_text("family", 200), i, 1))
        for i in range(1_500)
    ]
    assert {
        row.component_id
        for row in JaccardJoin(create_documents_df(spark, rows)).components().collect()
    } == {0}
    assert sum(pair_counts) < 5 * len(rows)


def test_large_clusters_just_below_threshold_avoid_quadratic_comparisons(
    spark, monkeypatch
):
    pair_counts = []
    original_linked = JaccardJoin._linked
    monkeypatch.setattr(
        JaccardJoin,
        "_linked",
        lambda join, pairs_df: pair_counts.append(pairs_df.count())
        or original_linked(join, pairs_df),
    )
    rows = [
        (i, f"{generate_text('article', 170)} {generate_text(i % 3, 30)} copy{i}")
        for i in range(1_200)
    ]
    components = JaccardJoin(create_documents_df(spark, rows)).components().collect()
    assert all(row.component_id == row.doc_id % 3 for row in components)
    assert sum(pair_counts) < 5 * len(rows)


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text("stays", 200)
    rows = [
        (5, text),
        (5, text),
        (9, replace_random_words(text, 0, 1)),
        (None, text),
        (1, None),
        (2, None),
        (None, "alone"),
    ]
    deduplicated_df = deduplicate_by_component(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert collect_row_counts(deduplicated_df.select("doc_id", "text")) == Counter(
        [(5, text), (1, None), (2, None), (None, "alone")]
    )
    assert_extra_columns_preserved(deduplicated_df)
