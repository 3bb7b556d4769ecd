"""Tests that pipelines that each saturate the cluster run sequentially to limit peak intermediate storage."""

import threading

import pytest

from shelfrank.session import MAX_SHARD_ROWS, run_concurrently, get_parallelism


@pytest.mark.parametrize(("missing_rows", "overlap"), [(1, True), (0, False)])
def test_pipelines_run_concurrently_only_below_cluster_capacity(
    spark, missing_rows, overlap
):
    second_started = threading.Event()

    def run_pipeline(index):
        return (
            second_started.set()
            if index
            else second_started.wait(10 if overlap else 0.3)
        )

    num_rows = MAX_SHARD_ROWS.of(spark) * get_parallelism(spark) - missing_rows
    assert run_concurrently(spark, run_pipeline, range(2), num_rows) == [overlap, None]
