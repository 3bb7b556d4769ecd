"""Diagnostic jobs for feature, label and prediction quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfrank.functions.text import process_text
from shelfrank.models import evaluation
from shelfrank.models.examples import LABEL
from shelfrank.models.ridge import fit_ridge
from shelfrank.operators import lexical, profiling
from shelfrank.operators.assemble import transform_columns
from shelfrank.operators.partitioning import repartition_if_small
from shelfrank.plans.stages import rows
from shelfrank.plans.workspace import Workspace
from shelfrank.sources.schemas import JUDGEMENTS, SEARCH_RESULTS


def _predict_ridge_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    examples = rows.lexical_examples(Workspace.open(spark, data_dir))
    return fit_ridge(examples).predict(examples.test)


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lexical feature's mean, dispersion and correlation with the relevance label."""
    return profiling.label_correlations(
        rows.lexical_table(Workspace.open(spark, data_dir)), lexical.FEATURES, LABEL
    )


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (1, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute approximate quantiles of each lexical feature, for spotting outliers and choosing thresholds."""
    return profiling.feature_quantiles(
        rows.lexical_table(Workspace.open(spark, data_dir)), lexical.FEATURES, percents
    )


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ridge model's test set bias and error by brand, search term length and relevance grade."""
    dimensions = {
        "brand": col("brand"),
        "term_words": col("word_len_of_search_term"),
        "grade": F.round(LABEL).cast("int"),
    }
    return evaluation.errors_by_segment(
        _predict_ridge_test_rows(spark, data_dir), dimensions
    )


def ranking_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the NDCG of the ridge model's ranking of held-out products for each search."""
    return evaluation.ndcg(_predict_ridge_test_rows(spark, data_dir))


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label disagreement for pairs judged more than once, which is irreducible error for any model."""
    judgements = repartition_if_small(
        Workspace.open(spark, data_dir).source(JUDGEMENTS)
    )
    return profiling.label_agreement(
        transform_columns(judgements, process_text, ["search_term"])
    )


def attribute_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise which attributes share words with search terms and whether matches are associated with higher relevance."""
    return lexical.summarize_attribute_matches(
        rows.attribute_pair_table(Workspace.open(spark, data_dir))
    )


def unmatched_search_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find search words that are absent from the product texts, which indicate typos and missing synonyms."""
    return lexical.find_unmatched_words(rows.processed(Workspace.open(spark, data_dir)))


def approx_frequent_searches(
    spark: SparkSession, data_dir: str, share: float = 0.0015
) -> DataFrame:
    """Find frequent processed search terms (heavy hitters) in live traffic, using `share` as the frequency threshold."""
    results = Workspace.open(spark, data_dir).source(SEARCH_RESULTS)
    raw_searches = (
        results.where(col("search_term").isNotNull())
        .select("search_id", "search_term")
        .distinct()
    )
    searches = transform_columns(
        repartition_if_small(raw_searches), process_text, ["search_term"]
    ).distinct()
    return profiling.frequent_values(searches, "search_term", share).withColumnRenamed(
        "count", "search_count"
    )
