"""Training corpus pipeline: quality filtering, deduplication, decontamination, secret redaction and packing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from shelfrank.llm.decontamination import mark_contaminated
from shelfrank.llm.jaccard import deduplicate_by_component
from shelfrank.llm.jobs import SEQUENCE_TOKENS, training_pieces
from shelfrank.llm.packing import pack_pieces
from shelfrank.llm.quality import evaluate_quality
from shelfrank.llm.secret_scan import scan_secrets
from shelfrank.llm.tables import open_table
from shelfrank.sources.store import Scratch

OUTPUT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and drop documents that are null, short, repetitive or mostly boilerplate."""
    return _replace_text(
        evaluate_quality(docs.select(*OUTPUT_COLUMNS)).where("kept"), col("clean_text")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest doc_id in each cluster of exact or near duplicates. Texts with no words are kept."""
    return deduplicate_by_component(docs.select(*OUTPUT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item, verbatim or re-parameterised. Null and empty texts are kept."""
    flagged_df = mark_contaminated(
        docs.select(*OUTPUT_COLUMNS), open_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.where("NOT contaminated").select(*OUTPUT_COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker. No rows are dropped, and texts without secrets are unchanged."""
    return _replace_text(
        scan_secrets(docs.select(*OUTPUT_COLUMNS)), coalesce("redacted", "text")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids, sequence and offset of each document piece. A null text yields only the end token."""
    return pack_pieces(training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each result as Parquet for the next stage.

    Every stage accepts empty tables, null or duplicate doc_ids and texts of any length, and ignores extra columns.
    """
    scratch = Scratch(spark, frees_shuffles=True)
    docs = open_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs


def _replace_text(docs: DataFrame, text: Column) -> DataFrame:
    return (
        docs.withColumn("text", text)
        .withColumn("n_chars", length("text").cast("long"))
        .select(*OUTPUT_COLUMNS)
    )
