"""Test that pairwise cosine similarity shuffles only the weights that can match a query, without dropping any."""

import pytest

from shelfrank.operators import tfidf
from tests.traffic import track_shuffle_bytes


@pytest.mark.parametrize("is_bitmap_crowded", [False, True])
def test_unmatched_term_weights_are_not_shuffled(
    spark, configure, monkeypatch, is_bitmap_crowded
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    num_pairs, terms_per_title = 500, 400
    query_length = "IF(id = 0, 40000, 1)" if is_bitmap_crowded else "1"
    monkeypatch.setattr(tfidf, "_MOST_PAGES", 1, raising=False)

    def create_docs(field, terms_expr):
        entries_expr = f"transform({terms_expr}, n -> named_struct('term', string(n), 'term_count', 1L)) AS terms"
        return spark.range(num_pairs).selectExpr(
            f"'{field}' AS field", "id AS text_key", "1L AS copies", entries_expr
        )

    titles_df = create_docs(
        "title", f"sequence(id * {terms_per_title}, (id + 1) * {terms_per_title} - 1)"
    )
    docs_df = titles_df.union(
        create_docs(
            "search_term",
            f"sequence(id * {terms_per_title} - {query_length} + 1, id * {terms_per_title})",
        )
    )
    vocab_df = tfidf.build_vocabulary(docs_df).localCheckpoint()
    weights_df = tfidf.compute_weight_lists(
        titles_df, vocab_df, ["text_key"]
    ).localCheckpoint()
    pairs_df = spark.range(num_pairs).selectExpr(
        "id", "1 AS brand_no", "id AS search_term_key", "id AS title_key"
    )
    get_shuffle_bytes = track_shuffle_bytes(spark)
    cosines = [
        row.cosine
        for row in tfidf.compute_pair_cosines(
            pairs_df, docs_df, vocab_df, weights_df, {"title": "cosine"}
        ).collect()
    ]
    assert cosines == pytest.approx([terms_per_title**-0.5] * num_pairs)
    assert is_bitmap_crowded or get_shuffle_bytes() < 2 * num_pairs * terms_per_title
