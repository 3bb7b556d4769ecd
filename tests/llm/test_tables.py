"""Tests that findings are joined correctly under every join strategy and most unmatched rows bypass the shuffle."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, length, lit, nvl

from shelfrank.llm import tables
from shelfrank.llm.tables import MAX_SCREEN_WORDS, document_key, join_sparse_findings
from shelfrank.sources.store import Scratch

# Synthetic data with extra columns whose names collide with the join's internal columns.
SCHEMA = "doc_id long, text string, word string, bits int, digest int, finding int"
ROWS = [(i, f"text {i}" + "!" * (i % 20 == 0), "w", i, 1, 2) for i in range(2_000)]
ROWS += [
    (None, "!", None, None, None, None),
    (None, None, "", 0, 0, 0),
    (1, "", "", 0, 0, 0),
    ROWS[0],
    ROWS[1],
]


def with_lengths(documents_df):
    """Add column `n`: the text length if the text ends with an exclamation mark, otherwise 0."""
    findings_df = documents_df.where(col("text").endswith("!")).select(
        document_key().alias("key"), length("text")
    )
    findings_df = Scratch(documents_df.sparkSession).keep(
        findings_df.toDF("key", "length").distinct()
    )
    return join_sparse_findings(
        documents_df,
        document_key(),
        findings_df,
        lambda finding: {"n": nvl(finding["length"], lit(0))},
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["rows", "empty"])
@pytest.mark.parametrize(
    ("threshold", "words"), [("10m", 1_000), (-1, 1_000), (-1, 7), (-1, 1)]
)
def test_all_join_strategies_match_findings_to_rows(
    spark, configure, rows, threshold, words
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    configure(MAX_SCREEN_WORDS.key, words)
    expected = Counter(
        (*row, len(row[1]) if (row[1] or "").endswith("!") else 0) for row in rows
    )
    assert (
        Counter(map(tuple, with_lengths(spark.createDataFrame(rows, SCHEMA)).collect()))
        == expected
    )


def test_most_unmatched_rows_bypass_join(spark, as_if_large, monkeypatch):
    join_input_counts = []
    original_join = tables.with_findings

    def spy_on_join(df, *args):
        join_input_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(tables, "with_findings", spy_on_join)
    with_lengths(spark.createDataFrame(ROWS, SCHEMA))
    assert 102 <= join_input_counts[0] <= 102 + 0.02 * len(ROWS)
