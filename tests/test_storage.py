"""Tests for stage caching, scratch tables and incremental tables, including recovery from failed runs."""

import os
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from shelfrank.plans import maintenance, versions
from shelfrank.plans.stages import rows
from shelfrank.plans.workspace import Workspace
from shelfrank.session import (
    MAX_BATCH_FILES,
    STORE_DIR_KEY,
    run_concurrently,
    shared_folder,
)
from shelfrank.sources import files
from shelfrank.sources.dataset import Dataset, SourceTable
from shelfrank.sources.incremental import AppendOnlyTable, IncrementalTable, VersionLog
from shelfrank.sources.reports import create_small_dataframe
from shelfrank.sources.schemas import (
    DESCRIPTIONS,
    JUDGEMENTS,
    SCHEMAS,
    DESCRIPTION_UPDATES,
)
from shelfrank.sources.store import Scratch, ArtifactStore
from tests.compare import assert_rows, assert_same_rows, defined
from tests.made_up import create_arrow_table, read_rows, write_tables


def inject_failure(df):
    return df.where(raise_error(lit("stopped on purpose")).isNull())


def test_partially_written_table_is_not_reused(spark, tmp_path):
    with pytest.raises(SparkRuntimeException, match="stopped on purpose"):
        ArtifactStore(spark, tmp_path).table(
            "numbers", "key", lambda: inject_failure(spark.range(5))
        )
    retry_store = ArtifactStore(spark, tmp_path)
    reuse_store = ArtifactStore(spark, tmp_path)
    assert retry_store.table("numbers", "key", lambda: spark.range(5)).count() == 5
    assert reuse_store.table("numbers", "key", pytest.fail).count() == 5
    assert (retry_store.actions, reuse_store.actions) == (
        {"numbers": "built"},
        {"numbers": "reused"},
    )


def test_concurrent_jobs_build_stage_once(spark, tmp_path):
    stores = [ArtifactStore(spark, tmp_path) for _ in range(3)]
    assert (
        run_concurrently(
            spark,
            lambda store: store.table("n", "key", lambda: spark.range(5)).count(),
            stores,
        )
        == [5] * 3
    )
    assert sorted(store.actions["n"] for store in stores) == [
        "built",
        "reused",
        "reused",
    ]


def test_second_writer_cannot_overwrite_version(spark, tmp_path):
    first_writer = VersionLog(spark, str(tmp_path))
    second_writer = VersionLog(spark, str(tmp_path))
    first_writer.publish({"by": "first"}, after=None)
    with pytest.raises(FileExistsError):
        second_writer.publish({"by": "second"}, after=None)
    assert second_writer.latest() == {"by": "first", "number": 0}


def test_source_change_rebuilds_only_dependent_stages(spark, odd):
    rows.lexical_table(Workspace.open(spark, odd))
    unchanged = Workspace.open(spark, odd)
    rows.lexical_table(unchanged)
    assert unchanged.store.actions == {"lexical": "reused"}

    filtered_source = SourceTable(
        unchanged.source(JUDGEMENTS).where("product_uid = 3"), "one product only"
    )
    changed = Workspace(Dataset(spark, odd).replacing(JUDGEMENTS, filtered_source))
    assert rows.lexical_table(changed).count() == filtered_source.frame.count()
    assert changed.store.actions == {
        "processed_products": "reused",
        "processed": "built",
        "lexical": "built",
    }


def test_directory_signature_detects_new_nested_files(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/day=1")
    initial_signature = files.signature(spark, str(tmp_path))
    assert files.signature(spark, str(tmp_path)) == initial_signature
    spark.range(3).write.mode("append").parquet(f"{tmp_path}/day=1")
    assert files.signature(spark, str(tmp_path)) != initial_signature


def test_scratch_space_removes_only_its_own_directory(spark):
    shared_dir = Path(shared_folder(spark))
    initial_paths = set(shared_dir.iterdir())
    with Scratch(spark) as scratch:
        first_df = scratch.keep(spark.range(4))
        second_df = scratch.keep(first_df)
        scratch.release(first_df)
        (scratch_dir,) = set(shared_dir.iterdir()) - initial_paths
        assert len(list(scratch_dir.iterdir())) == 1 and second_df.count() == 4
    assert set(shared_dir.iterdir()) == initial_paths


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_shared_folder_defaults_to_warehouse_dir_in_local_mode():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert (
        shared_folder(
            SimpleNamespace(
                conf={"spark.sql.warehouse.dir": "here"}, sparkContext=context
            )
        )
        == "here"
    )


def test_version_bump_rebuilds_stage_and_downstream_stages(spark, odd, monkeypatch):
    def run_stages():
        workspace = Workspace.open(spark, odd)
        rows.merged_table(workspace), rows.lexical_table(workspace)
        return workspace.store.actions

    run_stages()
    monkeypatch.setitem(
        versions.STAGE_VERSIONS,
        "processed",
        (99, versions.STAGE_VERSIONS["processed"][1]),
    )
    assert run_stages() == {
        "merged": "reused",
        "processed_products": "reused",
        "processed": "built",
        "lexical": "built",
    }


def test_append_preserves_existing_files_and_ignores_failed_or_replayed_batches(
    spark, tmp_path
):
    table = AppendOnlyTable(spark, str(tmp_path), "id long")
    assert table.read().isEmpty() and table.append(0, lambda: spark.range(2))
    initial_files = set(table.read().inputFiles())
    with pytest.raises(SparkRuntimeException, match="stopped on purpose"):
        table.append(1, lambda: inject_failure(spark.range(9)))
    assert not table.append(0, pytest.fail) and table.append(
        40, lambda: spark.range(2, 3)
    )
    assert_rows(table.read().toArrow(), [(0,), (1,), (2,)])
    assert initial_files < set(table.read().inputFiles())


def test_appended_batches_are_compacted(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), "id long", compact_after=2)
    for batch_id in range(6):
        table.append(
            batch_id, lambda: spark.range(batch_id, batch_id + 1, numPartitions=1)
        )
        assert (
            len({Path(file).parent for file in table.read().inputFiles()})
            == (batch_id + 1).bit_count()
        )
    assert_rows(
        AppendOnlyTable(spark, str(tmp_path), "id long").read().toArrow(),
        [(key,) for key in range(6)],
    )


def test_feed_file_is_retried_until_merged_and_not_read_again(
    spark, tmp_path, configure
):
    configure(MAX_BATCH_FILES.key, 2)
    feed_dir, batches = tmp_path / "the feed", []
    table = IncrementalTable(
        spark, str(tmp_path / "table"), ["id"], lambda df: df.distinct()
    )
    table.create_empty("id long")
    feed_dir.mkdir()

    def append_to_feed(*keys: int) -> SourceTable:
        for key in keys:
            pq.write_table(pa.table({"id": [key]}), feed_dir / f"{key} %.parquet")
        df = spark.read.schema("id long").parquet(str(feed_dir))
        return SourceTable(
            df, files.signature(spark, str(feed_dir)), parquet_path=str(feed_dir)
        )

    def record_batch(batch_df):
        batches.append(sorted(row.id for row in batch_df.collect()))
        return batch_df

    table.follow(append_to_feed(1, 2, 3), record_batch)
    assert list(map(len, batches)) == [2, 1]
    # Corrupt the consumed files, preserving sizes and timestamps so the file listing looks unchanged.
    for file in feed_dir.iterdir():
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    with pytest.raises(SparkRuntimeException, match="stopped on purpose"):
        table.follow(append_to_feed(4), lambda batch_df: inject_failure(spark.range(1)))
    table.follow(append_to_feed(), record_batch)
    table.follow(append_to_feed(), pytest.fail)
    table.follow(SourceTable(spark.range(4, 6), "rows without files"), record_batch)
    assert batches[2:] == [[4], [4, 5]]
    assert_rows(table.read().toArrow(), [(key,) for key in range(1, 6)])


def test_upsert_descriptions_handles_out_of_order_updates(spark, small, tmp_path):
    feed_dir = tmp_path / f"{DESCRIPTION_UPDATES}.parquet"
    feed_dir.mkdir()
    pq.write_table(
        create_arrow_table(DESCRIPTIONS, read_rows(small, DESCRIPTIONS)),
        tmp_path / f"{DESCRIPTIONS}.parquet",
    )
    updates = sorted(
        read_rows(small, DESCRIPTION_UPDATES), key=lambda update: update[2]
    )
    for batch_id, batch in enumerate(
        [updates[len(updates) // 2 :], updates[: len(updates) // 2]]
    ):
        pq.write_table(
            create_arrow_table(DESCRIPTION_UPDATES, batch),
            feed_dir / f"{batch_id}.parquet",
        )
        current_df = maintenance.upsert_descriptions(spark, str(tmp_path))
    assert_same_rows(current_df.toArrow(), defined(small, "upsert_descriptions"))


def test_new_feed_file_incrementally_updates_only_affected_products(
    spark, small, tmp_path, configure
):
    configure(STORE_DIR_KEY, tmp_path / "store")
    tables = {table: read_rows(small, table) for table in SCHEMAS}
    data_dir = tmp_path / "shop"
    feed_dir = tmp_path / "shop" / f"{DESCRIPTION_UPDATES}.parquet"
    feed_dir.mkdir(parents=True)
    for table, records in tables.items():
        path = (
            feed_dir / "1.parquet"
            if table == DESCRIPTION_UPDATES
            else data_dir / f"{table}.parquet"
        )
        pq.write_table(create_arrow_table(table, records), path)
    jobs = (maintenance.upsert_descriptions, maintenance.refresh_lexical_features)
    initial_files = [set(job(spark, str(data_dir)).inputFiles()) for job in jobs]

    updated_uid = tables[JUDGEMENTS][0][1]
    last_updated_at = max(update[2] for update in tables[DESCRIPTION_UPDATES])
    updates = [
        (2**62, updated_uid, last_updated_at, False, "three new words"),
        tables[DESCRIPTION_UPDATES][0],
    ]
    pq.write_table(
        create_arrow_table(DESCRIPTION_UPDATES, updates), feed_dir / "2.parquet"
    )
    descriptions_df, features_df = results = [job(spark, str(data_dir)) for job in jobs]
    assert all(
        old_files < set(df.inputFiles())
        for old_files, df in zip(initial_files, results)
    )
    delta_dfs = [
        spark.read.parquet(*set(df.inputFiles()) - old_files)
        for old_files, df in zip(initial_files, results)
    ]
    affected_ids = {
        key for key, product_uid, *_ in tables[JUDGEMENTS] if product_uid == updated_uid
    }
    assert (
        delta_dfs[0].count() == 1
        and {row.id for row in delta_dfs[1].collect()} == affected_ids
    )
    assert (
        descriptions_df.where(col("product_uid") == updated_uid)
        .first()
        .product_description
        == "three new words"
    )
    assert all(
        row.refreshed and row.word_len_of_description == 3
        for row in features_df.collect()
        if row.id in affected_ids
    )


def test_merges_are_idempotent_atomic_and_survive_compaction(spark, tmp_path):
    def create_counts_df(*pairs):
        return create_small_dataframe(spark, pairs, "key string, n long")

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = IncrementalTable(spark, str(tmp_path), ["key"], sum_by_key, compact_after=2)
    table.create(lambda: create_counts_df(("a", 1), (None, 1), ("untouched", 9)))
    assert table.merge(0, lambda: create_counts_df(("a", 1), ("a", 1), (None, 1)))
    assert not table.merge(0, pytest.fail)
    with pytest.raises(SparkRuntimeException, match="stopped on purpose"):
        table.merge(1, lambda: inject_failure(create_counts_df(("a", 100))))
    assert_rows(table.read().toArrow(), [("a", 3), (None, 2), ("untouched", 9)])

    table.merge(1, lambda: create_counts_df(("b", 1)))
    table.merge(2, lambda: create_counts_df(("b", 1), (None, 1)))
    table.create(pytest.fail)
    assert_rows(
        table.read().toArrow(), [("a", 3), (None, 3), ("untouched", 9), ("b", 2)]
    )


def test_upsert_descriptions_is_idempotent(spark, odd):
    initial_df = maintenance.upsert_descriptions(spark, odd)
    assert sorted(maintenance.upsert_descriptions(spark, odd).inputFiles()) == sorted(
        initial_df.inputFiles()
    )


def test_refreshed_features_match_full_rebuild(spark, shop, tmp_path):
    current_descriptions = [
        tuple(row.values())[:2]
        for row in defined(shop, "upsert_descriptions").to_pylist()
    ]
    tables = {table: read_rows(shop, table) for table in SCHEMAS}
    expected = defined(
        write_tables(tmp_path, {**tables, DESCRIPTIONS: current_descriptions}),
        "lexical_features",
    )
    updated_uids = {update[1] for update in tables[DESCRIPTION_UPDATES]}

    for _ in range(2):
        refreshed = maintenance.refresh_lexical_features(spark, shop).toArrow()
        assert_same_rows(refreshed.drop_columns("refreshed"), expected)
        flags = set(
            zip(refreshed["id"].to_pylist(), refreshed["refreshed"].to_pylist())
        )
        assert flags == {
            (key, product_uid in updated_uids)
            for key, product_uid, *_ in tables[JUDGEMENTS]
        }
