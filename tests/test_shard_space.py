"""Test that steps over many shards retain only aggregated sums on disk, not intermediate contributions."""

import numpy as np

from shelfrank.operators.shards import Shards, build_contribution
from shelfrank.session import temporary_settings
from shelfrank.sources.store import Scratch, ArtifactStore
from tests.traffic import track_shuffle_bytes


def test_step_over_many_shards_retains_only_sums_on_disk(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        "shelfrank.sources.store.shared_folder", lambda _: str(tmp_path)
    )
    num_shards = 40
    num_shared_keys = 200
    vector_size = 100

    def get_keys(shard_rows):
        return np.append(
            np.arange(num_shared_keys), num_shared_keys + shard_rows["id"][0].as_py()
        )

    def generate_vectors(shard):
        return np.random.default_rng(shard).random((num_shared_keys + 1, vector_size))

    def emit_vectors(shard_rows, sums):
        return build_contribution(
            shard_rows,
            get_keys(shard_rows),
            generate_vectors(shard_rows["id"][0].as_py()),
        )

    with Scratch(spark) as scratch:
        shards = Shards(
            spark.range(num_shards).selectExpr("id", "int(id) AS shard"),
            num_shards,
            get_keys,
            scratch,
            tasks=20,
        )
        get_shuffle_bytes = track_shuffle_bytes(spark)
        sums = shards.step(emit_vectors, None, vector_size)
        stored_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        assert (
            get_shuffle_bytes() + stored_bytes
            < 0.2 * num_shards * generate_vectors(0).nbytes
        )

        total = sum(generate_vectors(shard) for shard in range(num_shards))
        expected = np.vstack(
            [
                total[:num_shared_keys],
                *(
                    generate_vectors(shard)[num_shared_keys:]
                    for shard in range(num_shards)
                ),
            ]
        )
        keys, buffers = zip(
            *shards.apply(
                lambda shard_rows, shard_sums: shard_sums,
                sums,
                "key long, vector binary",
            ).collect()
        )
        assert (
            np.bincount(keys).tolist()
            == [num_shards] * num_shared_keys + [1] * num_shards
        )
        np.testing.assert_allclose(
            [np.frombuffer(vector_bytes) for vector_bytes in buffers],
            expected[list(keys)],
        )
        shards.release(sums)


def test_materialized_table_leaves_no_shuffle_files(spark, tmp_path):
    get_shuffle_bytes = track_shuffle_bytes(spark)
    df = ArtifactStore(spark, tmp_path).table(
        "numbers", "all", lambda: spark.range(100_000).repartition(3)
    )
    assert len(df.collect()) == 100_000
    assert get_shuffle_bytes() == 0


def test_temporary_setting_is_restored_after_last_overlapping_context_exits(spark):
    first_context, second_context = (
        temporary_settings(spark, {"spark.shelfrank.trial": "on"}) for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get("spark.shelfrank.trial", None) == "on"
    assert spark.conf.get("spark.shelfrank.trial", None) is None
