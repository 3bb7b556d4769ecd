"""Jobs that ingest delivered CSV files into typed tables and quarantine invalid records."""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import assemble
from shelfrank.operators.partitioning import (
    skew_aware_join,
    add_row_number,
    repartition_if_small,
)
from shelfrank.plans.workspace import Workspace
from shelfrank.session import run_concurrently
from shelfrank.sources import deliveries
from shelfrank.sources.schemas import ATTRIBUTES, DELIVERIES, DESCRIPTIONS, JUDGEMENTS
from shelfrank.sources.store import Scratch


def load_table(workspace: Workspace, table: str) -> DataFrame:
    """Parse one table's files once; store `rejected_TABLE` and `delivered_TABLE`, and return the latter."""

    @cache
    def get_parsed_records() -> DataFrame:
        return scratch.keep(
            deliveries.parse_records(
                repartition_if_small(workspace.source(DELIVERIES)), [table]
            )
        )

    with Scratch(workspace.spark) as scratch:
        workspace.stage(
            f"rejected_{table}",
            [DELIVERIES],
            lambda: deliveries.get_rejected_records(get_parsed_records()),
        )
        return workspace.stage(
            f"delivered_{table}",
            [DELIVERIES],
            lambda: deliveries.get_valid_records(get_parsed_records(), table),
        )


def load_judgement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records from all delivered judgement files, each with its `file_id`."""
    return load_table(Workspace.open(spark, data_dir), JUDGEMENTS)


def load_description_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records from all delivered description files, each with its `file_id`."""
    return load_table(Workspace.open(spark, data_dir), DESCRIPTIONS)


def load_attribute_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records from all delivered attribute files, each with its `file_id`."""
    return load_table(Workspace.open(spark, data_dir), ATTRIBUTES)


def merged_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the ingested judgements to every ingested description and brand of their product."""
    workspace = Workspace.open(spark, data_dir)

    def build() -> DataFrame:
        tables = (JUDGEMENTS, DESCRIPTIONS, ATTRIBUTES)
        judgements, descriptions, attributes = run_concurrently(
            spark, partial(load_table, workspace), tables
        )
        merged = judgements
        for texts, column in (
            (descriptions, "product_description"),
            (assemble.select_brands(attributes), "brand"),
        ):
            numbered = add_row_number(
                texts.select("product_uid", column), "product_uid", [column], "copy_no"
            )
            merged = skew_aware_join(
                merged,
                numbered,
                ["product_uid"],
                spread_by="file_id",
                numbered_by="copy_no",
                keys_from=judgements,
            ).drop("copy_no")
        return merged.select(*judgements.columns, "product_description", "brand").drop(
            "file_id"
        )

    return workspace.stage("delivered_merged", [DELIVERIES], build)


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivered file's records by status: valid, wrong column count or invalid number."""
    return deliveries.build_load_report(
        repartition_if_small(Workspace.open(spark, data_dir).source(DELIVERIES))
    )
