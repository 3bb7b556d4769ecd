"""Backfill each streaming job from scratch by replaying a source table's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.plans.serving import saved_ridge_model
from shelfrank.plans.stages import rows
from shelfrank.plans.workspace import Workspace
from shelfrank.sources.schemas import (
    DELIVERIES,
    DESCRIPTIONS,
    JUDGEMENTS,
    SEARCH_RESULTS,
    DESCRIPTION_UPDATES,
)
from shelfrank.streaming import jobs
from shelfrank.streaming.feeds import StreamJob, replay_as_stream


def _run_backfill(workspace: Workspace, job: StreamJob, table: str) -> DataFrame:
    return job.catch_up(
        replay_as_stream(workspace.source(table), f"{job.folder}/feed", table)
    )


def stream_ingest_judgement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest judgement files as they arrive and return each distinct valid record with its occurrence count."""
    workspace = Workspace.open(spark, data_dir)
    return _run_backfill(
        workspace,
        jobs.JudgementIngestJob(spark, workspace.store.new_folder("streams/ingest")),
        DELIVERIES,
    )


def stream_score_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming search result once with the saved ridge model."""
    workspace = Workspace.open(spark, data_dir)
    folder = workspace.store.new_folder("streams/scores")
    job = jobs.ResultScoringJob(
        spark, folder, rows.products(workspace), saved_ridge_model(workspace)
    )
    return _run_backfill(workspace, job, SEARCH_RESULTS)


def stream_hourly_match_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live results, searches and search word matches in product titles by hour."""
    workspace = Workspace.open(spark, data_dir)
    job = jobs.HourlyMatchQualityJob(
        spark, workspace.store.new_folder("streams/match_quality")
    )
    return _run_backfill(workspace, job, SEARCH_RESULTS)


def stream_ridge_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the ridge coefficients after each batch of judgements without rereading earlier batches."""
    workspace = Workspace.open(spark, data_dir)
    job = jobs.RidgeRefitJob(
        spark, workspace.store.new_folder("streams/ridge"), rows.products(workspace)
    )
    return _run_backfill(workspace, job, JUDGEMENTS)


def stream_processed_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the processed descriptions from the change feed."""
    workspace = Workspace.open(spark, data_dir)
    folder = workspace.store.new_folder("streams/descriptions")
    return _run_backfill(
        workspace,
        jobs.DescriptionProcessingJob(spark, folder, workspace.source(DESCRIPTIONS)),
        DESCRIPTION_UPDATES,
    )
