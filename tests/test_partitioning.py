"""Test that skewed keys are distributed across tasks without changing results."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, when

from shelfrank.operators import partitioning
from shelfrank.operators.partitioning import (
    skew_aware_join,
    add_row_number,
    top_n_per_group,
    with_surrogate_ids,
)
from shelfrank.operators.reduction import sum_batches
from shelfrank.session import MAX_GROUP_ROWS
from tests.compare import assert_same_rows


def max_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def facts(spark):
    skewed_key = when(col("id") % 3 > 0, 0).when(col("id") % 10 > 0, col("id") % 500)
    return spark.range(6_000).withColumn("key", skewed_key)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_distributes_skewed_fact_key(spark, facts, configure, how):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup_df = spark.range(600).select(
        (col("id") % 400).alias("key"), col("id").alias("value")
    )
    joined_df = skew_aware_join(facts, lookup_df, ["key"], spread_by="id", how=how)
    assert_same_rows(joined_df.toArrow(), facts.join(lookup_df, "key", how).toArrow())
    assert max_partition_fraction(joined_df) < 0.4


def test_join_distributes_skewed_lookup_key(spark, facts, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(MAX_GROUP_ROWS.key, 100)
    lookup_df = add_row_number(
        facts.dropna().toDF("value", "key"), "key", ["value"], "number"
    )
    small_df = spark.range(20).withColumn("key", col("id"))
    joined_df = skew_aware_join(
        small_df, lookup_df, ["key"], spread_by="id", numbered_by="number"
    )
    assert_same_rows(
        joined_df.toArrow(), small_df.join(lookup_df, "key", "left").toArrow()
    )
    assert max_partition_fraction(joined_df) < 0.4


def test_distributed_row_number_matches_window_function(facts, configure):
    configure(MAX_GROUP_ROWS.key, 100)
    df = facts.dropna().select(
        "key", when(col("id") % 2 == 0, col("id") % 7).alias("value")
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(asc_nulls_last("value"))
    )
    assert_same_rows(
        add_row_number(df, "key", ["value"], "n").toArrow(),
        df.withColumn("n", row_number).toArrow(),
    )


@pytest.mark.parametrize("hashes", [7, 1 << 32])
def test_surrogate_ids_are_partition_independent_and_unique_despite_hash_collisions(
    spark, monkeypatch, hashes
):
    monkeypatch.setattr(partitioning, "_ID_HASHES", hashes)
    words_df = spark.range(300).select(when(col("id") > 0, F.hex("id")).alias("word"))
    first_ids, second_ids = (
        dict(with_surrogate_ids(words_df.repartition(n), "id", ["word"]).collect())
        for n in (1, 7)
    )
    assert first_ids == second_ids
    assert len(set(first_ids.values())) == 300 and min(first_ids.values()) >= 0


def test_top_n_applies_limit_before_shuffle(facts, capsys):
    top_n_per_group(facts, ["key"], ["id"], 3).explain()
    assert "Partial" in next(
        line
        for line in reversed(capsys.readouterr().out.splitlines())
        if "GroupLimit" in line
    )


def test_sum_batches_tree_reduces_partial_sums(spark):
    def summarize_batch(batch):
        return np.array([batch.num_rows, batch["id"].to_numpy().sum()])

    assert sum_batches(spark.range(0, 30, 1, 40), summarize_batch, (2,)).tolist() == [
        30,
        435,
    ]
    assert sum_batches(spark.range(0), summarize_batch, (2,)).tolist() == [0, 0]
