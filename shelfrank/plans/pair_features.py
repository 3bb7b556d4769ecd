"""Jobs that compute character- and word-level similarity features for query-product pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.similarity import edit_ratios
from shelfrank.models.examples import LABEL
from shelfrank.operators import assemble, fuzzy, lexical
from shelfrank.operators.partitioning import repartition_if_small
from shelfrank.plans.stages import rows
from shelfrank.plans.workspace import Workspace
from shelfrank.sources.schemas import DESCRIPTIONS, JUDGEMENTS


def lexical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 14 word count, overlap and ratio features for each query against the title, description and brand."""
    return rows.lexical_table(Workspace.open(spark, data_dir)).select(
        *assemble.ROW_KEY, LABEL, *lexical.FEATURES
    )


def attribute_lexical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overlap features for each judgement against each attribute value of its product."""
    pairs = rows.attribute_pair_table(Workspace.open(spark, data_dir))
    return pairs.select(
        "id", "attribute_no", "name", LABEL, *lexical.ATTRIBUTE_FEATURES
    )


def title_edit_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full and partial (best substring) edit similarity between each raw query and raw title."""
    judgements = repartition_if_small(
        Workspace.open(spark, data_dir).source(JUDGEMENTS)
    )
    scored = judgements.select(
        "id", edit_ratios("search_term", "product_title").alias("ratios")
    )
    return scored.select("id", "ratios.*").toDF("id", "full_ratio", "partial_ratio")


def fuzzy_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six edit-similarity features for each processed query against the title, description and brand."""
    return rows.fuzzy_table(Workspace.open(spark, data_dir))


def best_description_passage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the description passage that best matches each query, to explain its partial match score."""
    workspace = Workspace.open(spark, data_dir)
    return fuzzy.best_passages(
        assemble.join_descriptions(
            workspace.source(JUDGEMENTS), workspace.source(DESCRIPTIONS)
        )
    )
