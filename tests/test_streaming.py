"""Tests that streaming jobs match their batch equivalents despite out-of-order data and restarts."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfrank.plans import loading, modelling
from shelfrank.plans.stages import rows
from shelfrank.plans.workspace import Workspace
from shelfrank.sources.schemas import (
    DELIVERIES,
    DESCRIPTIONS,
    JUDGEMENTS,
    SEARCH_RESULTS,
    DESCRIPTION_UPDATES,
)
from shelfrank.streaming import backfill, jobs
from shelfrank.streaming.feeds import read_feed
from tests.compare import assert_rows, assert_same_rows, defined
from tests.made_up import EDGE_CASE_TABLES, create_arrow_table, read_rows

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


@pytest.fixture
def workspace(spark, odd):
    return Workspace.open(spark, odd)


@pytest.fixture
def interrupted(spark, tmp_path):
    """Run a job on reversed rows split across two files, crashing and restarting after the first batch is written."""

    def append_to_feed(filename, table, records):
        (tmp_path / "feed").mkdir(exist_ok=True)
        pq.write_table(create_arrow_table(table, records), tmp_path / "feed" / filename)
        return read_feed(spark, str(tmp_path / "feed"), table, files_per_batch=1)

    def run_with_restart(job_class, table, *args, split_at=4):
        class FailingJob(job_class):
            def absorb(self, batch_df, batch_id):
                super().absorb(batch_df, batch_id)
                raise RuntimeError("stopped on purpose")

        reversed_rows = EDGE_CASE_TABLES[table][::-1]
        job_dir = str(tmp_path / "job")
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            FailingJob(spark, job_dir, *args).catch_up(
                append_to_feed("1.parquet", table, reversed_rows[:split_at])
            )
        restarted_job = job_class(spark, job_dir, *args)
        restarted_job.catch_up(
            append_to_feed("2.parquet", table, reversed_rows[split_at:])
        )
        return restarted_job

    return run_with_restart


def assert_ingested(spark, data_dir, result):
    file_ids_by_record = defaultdict(list)
    for file_id, *record in loading.load_judgement_files(spark, data_dir).collect():
        file_ids_by_record[tuple(record)].append(file_id)
    assert_rows(
        result.toArrow(),
        [(*record, min(ids), len(ids)) for record, ids in file_ids_by_record.items()],
    )


def assert_refitted(spark, data_dir, result):
    assert_same_rows(
        result.drop("train_rows").toArrow(),
        modelling.ridge_coefficients(spark, data_dir).toArrow(),
        1e-7,
    )
    split_sizes = {
        row["side"]: row["row_count"]
        for row in defined(data_dir, "mean_baseline_rmse").to_pylist()
    }
    assert {row.train_rows for row in result.collect()} == {split_sizes["train"]}


def test_ingest_counts_each_file_once_after_restart(spark, odd, interrupted):
    job = interrupted(jobs.JudgementIngestJob, DELIVERIES, split_at=5)
    assert_ingested(spark, odd, job.result())
    report = loading.csv_load_report(spark, odd).where("dataset = 'train'").collect()
    assert job.quarantine.read().count() == sum(
        row.wrong_width + row.bad_number for row in report
    )


@pytest.fixture
def as_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr("shelfrank.session._is_local", lambda session: False)
    yield
    assert "RocksDB" in spark.conf.get(STATE_STORE_PROVIDER_KEY)
    spark.conf.unset(STATE_STORE_PROVIDER_KEY)


def test_hourly_aggregates_count_late_and_duplicate_results_once(odd, interrupted):
    job = interrupted(jobs.HourlyMatchQualityJob, SEARCH_RESULTS)
    assert_same_rows(
        job.result().toArrow(), defined(odd, "stream_hourly_match_quality")
    )


def test_late_update_does_not_restore_deleted_product(odd, workspace, interrupted):
    job = interrupted(
        jobs.DescriptionProcessingJob,
        DESCRIPTION_UPDATES,
        workspace.source(DESCRIPTIONS),
        split_at=8,
    )
    assert_same_rows(
        job.result().toArrow(), defined(odd, "stream_processed_descriptions")
    )


@pytest.mark.parametrize(
    ("job", "check"),
    [
        (backfill.stream_ingest_judgement_files, assert_ingested),
        (backfill.stream_ridge_refit, assert_refitted),
    ],
)
def test_backfills_match_batch_jobs(spark, small, job, check):
    check(spark, small, job(spark, small))
