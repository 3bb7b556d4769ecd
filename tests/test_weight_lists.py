"""Tests that per-document TF-IDF weight lists are computed without shuffling every document-term entry."""

from shelfrank.operators import tfidf
from tests.traffic import track_shuffle_bytes


def test_term_weighting_shuffles_only_distinct_terms(spark):
    terms_expr = "transform(sequence(1, 200), n -> named_struct('term', string(n), 'term_count', id % n + 1)) AS terms"
    documents_df = spark.range(2_000).selectExpr("'title' AS field", "id", terms_expr)
    vocab_df = spark.range(300).selectExpr(
        "'title' AS field", "string(id) AS term", "id AS term_id", "1 + id / 9 AS idf"
    )
    get_shuffle_bytes = track_shuffle_bytes(spark)
    weights_df = tfidf.entries(
        tfidf.compute_weight_lists(documents_df, vocab_df, ["id"])
    )
    assert weights_df.toArrow().num_rows == 400_000
    assert get_shuffle_bytes() < 400_000
