"""Text cleaning jobs: unit normalisation, markup removal, stemming, accent stripping and spelling correction."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode

from shelfrank.functions import normalize
from shelfrank.functions.text import (
    process_text,
    stem,
    strip_accents,
    tokens,
    word_count,
)
from shelfrank.operators import assemble, spelling
from shelfrank.operators.partitioning import repartition_if_small
from shelfrank.plans.workspace import Workspace
from shelfrank.sources.schemas import (
    ATTRIBUTES,
    DESCRIPTIONS,
    JUDGEMENTS,
    SPELLING_FIXES,
)
from shelfrank.sources.store import Scratch


def _read_source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return repartition_if_small(Workspace.open(spark, data_dir).source(table))


def normalize_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the numbers and units of measure in each attribute value."""
    return _read_source(spark, data_dir, ATTRIBUTES).withColumn(
        "normalized", normalize.normalize_units(col("value"))
    )


def clean_markup(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Remove HTML entities, tag fragments and selected symbols from each description."""
    cleaned = normalize.clean_markup(col("product_description"), strict)
    return _read_source(spark, data_dir, DESCRIPTIONS).select(
        "product_uid", cleaned.alias("cleaned")
    )


def clean_markup_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove markup, punctuation, possessives, bracketed notes and sizes from each description."""
    return clean_markup(spark, data_dir, strict=True)


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tokens across all descriptions, with their Porter stems and occurrence counts."""
    token = explode(tokens(col("product_description"))).alias("token")
    counts = (
        _read_source(spark, data_dir, DESCRIPTIONS)
        .select(token)
        .groupBy("token")
        .agg(count("*").alias("occurrences"))
    )
    return counts.select("token", stem(col("token")).alias("stem"), "occurrences")


def processed_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full text pipeline on each description, from unit normalisation to stemming, and add its word count."""
    processed = process_text(col("product_description")).alias("processed_text")
    texts = _read_source(spark, data_dir, DESCRIPTIONS).select("product_uid", processed)
    return texts.withColumn("word_count", word_count(col("processed_text")))


def custom_text_function(
    spark: SparkSession,
    data_dir: str,
    transformation: Callable[[Column], Column] = strip_accents,
    columns: Sequence[str] = ("product_title", "search_term"),
) -> DataFrame:
    """Apply a custom transformation to text columns of the judgements. Strips accents by default."""
    judgements = _read_source(spark, data_dir, JUDGEMENTS).select("id", *columns)
    return assemble.transform_columns(judgements, transformation, columns)


def correct_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each judgement's search term with one spelling dictionary lookup, returning raw and processed forms."""
    workspace = Workspace.open(spark, data_dir)
    corrected = col("corrected_term")
    return spelling.with_corrections(
        workspace.source(JUDGEMENTS), workspace.source(SPELLING_FIXES)
    ).select(
        "id",
        corrected,
        (~corrected.eqNullSafe(col("search_term"))).alias("was_changed"),
        process_text(corrected).alias("processed_term"),
    )


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest spelling dictionary entries: the most similar title word for each search word that appears in no title."""
    return spelling.suggest_corrections(
        Workspace.open(spark, data_dir).source(JUDGEMENTS), Scratch(spark)
    )


def brand_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each brand spelling to the most frequent spelling in its group of similar variants."""
    return spelling.group_brand_variants(
        assemble.select_brands(Workspace.open(spark, data_dir).source(ATTRIBUTES)),
        Scratch(spark),
    )
