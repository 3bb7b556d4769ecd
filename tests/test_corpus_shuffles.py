"""Test that corpus encoding and PPMI weighting avoid shuffling unnecessary rows."""

import pytest

from shelfrank.operators import corpus
from tests.traffic import track_shuffle_bytes


@pytest.fixture(autouse=True)
def no_broadcasts(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def test_encoding_does_not_shuffle_one_row_per_token(spark):
    text_expr = "concat_ws(' ', transform(sequence(0, 299), place -> string((id + place) % 11))) AS text"
    texts = spark.range(1_000).selectExpr("id AS text_key", "1L AS copies", text_expr)
    vocabulary = spark.range(10).selectExpr("string(id) AS word", "id AS word_id")
    get_shuffle_bytes = track_shuffle_bytes(spark)
    encoded = corpus.encode(texts, vocabulary)
    actual = {row.text_key: row.word_ids for row in encoded.collect()}
    assert get_shuffle_bytes() < 2 * 300_000
    assert actual == {
        key: [i % 11 for i in range(key, key + 300) if i % 11 < 10]
        for key in range(1_000)
    }


def test_ppmi_joins_each_pair_once_and_emits_both_orders(spark, capsys):
    pairs = spark.range(9).selectExpr(
        "id div 3 AS word_id", "id % 3 AS context_id", "2L AS pair_count"
    )
    totals = spark.range(3).selectExpr(
        "id AS word_id", "string(id) AS word", "6L AS total"
    )
    ppmi_df = corpus.compute_pair_ppmi(pairs, totals)
    ppmi_df.explain()
    assert " <= " in capsys.readouterr().out
    assert sorted(ppmi_df.collect()) == [
        (a, b, str(a), str(b), 2, 0.0) for a in range(3) for b in range(3)
    ]
