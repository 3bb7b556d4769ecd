"""Test that narrow rows are batched by shard to reduce shuffle size without data loss."""

import numpy as np
import pyarrow as pa

from shelfrank.operators.shards import Shards
from shelfrank.sources.store import Scratch
from tests.traffic import track_shuffle_bytes


def test_shard_rows_are_shuffled_in_batches(spark, monkeypatch):
    num_rows = 200_000
    get_shuffle_bytes = track_shuffle_bytes(spark)
    shuffle_sizes = []

    def materialize_and_record_shuffle(shards, df):
        bucketed_df = shards._scratch.keep_bucketed(df, "shard", shards._buckets)
        shuffle_sizes.append(get_shuffle_bytes())
        return bucketed_df

    def summarize_shard(shard_rows, _):
        return pa.table(
            {"rows": [len(shard_rows)], "total": [shard_rows["row"].to_numpy().sum()]}
        )

    monkeypatch.setattr(Shards, "_keep_by_shard", materialize_and_record_shuffle)
    with Scratch(spark) as scratch:
        entries_df = spark.range(num_rows).selectExpr(
            "int(id % 4) AS shard", "id div 100 AS row", "id * 7 % 251 AS column"
        )
        actual_df = Shards(
            entries_df, 4, lambda shard_rows: np.arange(1), scratch
        ).apply(summarize_shard, None, "rows long, total long")
        assert (
            actual_df.collect()
            == [(num_rows // 4, 25 * sum(range(num_rows // 100)))] * 4
        )
    assert shuffle_sizes[0] < num_rows
