"""Jobs that join the three sources into the judgement table, and data quality checks before and after the join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.operators import assemble, fields, profiling
from shelfrank.plans.stages import rows
from shelfrank.plans.workspace import Workspace
from shelfrank.sources.store import Scratch


def _sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    workspace = Workspace.open(spark, data_dir)
    return [workspace.source(table) for table in rows.JUDGEMENT_SOURCES]


def merged_judgements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every judgement joined with its product description, once per brand row of the product."""
    return rows.merged_table(Workspace.open(spark, data_dir))


def processed_judgements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged judgements with the title, search term, description and brand normalised and stemmed."""
    return rows.processed(Workspace.open(spark, data_dir))


def judgements_with_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every judgement joined with its product description, once per attribute row of the product."""
    judgements, descriptions, attributes = _sources(spark, data_dir)
    with_descriptions = assemble.join_descriptions(judgements, descriptions)
    with_attributes = assemble.join_attributes(
        with_descriptions, assemble.number_attributes(attributes)
    )
    return with_attributes.select(
        "id",
        "attribute_no",
        *judgements.columns[1:],
        "product_description",
        "name",
        "value",
    )


def source_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and duplicate source records that cause null texts or join fan-out."""
    return profiling.source_findings(*_sources(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column of the judgement-attribute table, omitting columns with no nulls."""
    return profiling.joined_null_profile(_sources(spark, data_dir), "product_uid")


def processed_preview(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the first `count` processed judgements by id and write them to a Markdown report for manual review."""
    workspace = Workspace.open(spark, data_dir)
    scratch = Scratch(spark)
    judgements, descriptions, attributes = (
        workspace.source(table) for table in rows.JUDGEMENT_SOURCES
    )
    # Every judgement yields at least one row, so only the first `count` and their products need to be processed.
    first_judgements = scratch.keep(judgements.orderBy("id").limit(count))
    in_preview = col("product_uid").isin(
        [row.product_uid for row in first_judgements.select("product_uid").collect()]
    )
    products = assemble.process_products(
        assemble.products(descriptions.where(in_preview), attributes.where(in_preview))
    )
    processed = assemble.merge_processed(first_judgements, scratch.keep(products))
    preview = scratch.keep(profiling.preview(processed, assemble.ROW_KEY, count))
    workspace.report("processed_preview", preview, count)
    return preview


def joined_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the composite text fields of each processed judgement, such as description concatenated with brand."""
    return fields.build_composite_texts(rows.processed(Workspace.open(spark, data_dir)))
