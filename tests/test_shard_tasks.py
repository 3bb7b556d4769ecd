"""Test that shards are distributed evenly across tasks to avoid stragglers."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from shelfrank.operators.shards import Shards
from shelfrank.sources.store import Scratch


@pytest.mark.parametrize(("count", "tasks"), [(13, 13), (30, 10), (12, 4)])
def test_shards_are_balanced_across_tasks(spark, count, tasks):
    with Scratch(spark) as scratch:
        df = spark.range(count).selectExpr("id", "int(id) AS shard")
        shards = Shards(df, count, lambda shard_rows: np.arange(1), scratch, tasks)
        actual_df = shards.apply(
            lambda shard_rows, _: shard_rows.select(["id", "number"]),
            None,
            "id long, number int",
        )
        ids, shard_numbers, partition_ids = zip(
            *actual_df.select("*", spark_partition_id()).collect()
        )
    assert list(Counter(partition_ids).values()) == [count // tasks] * tasks
    assert (
        sorted(ids) == list(range(count))
        and len(set(np.subtract(shard_numbers, ids))) == 1
    )
