"""Scoring and reranking of unlabelled search results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from shelfrank.models.examples import Model, assemble_features
from shelfrank.operators import assemble, lexical
from shelfrank.operators.partitioning import top_n_per_group


def featurize_results(
    results_df: DataFrame, processed_products_df: DataFrame
) -> DataFrame:
    """Compute the same `features` as for judgements, one row per result and brand row. Results must be unique."""
    pairs_df = lexical.with_features(
        assemble.merge_processed(results_df, processed_products_df, key="result_id")
    )
    return pairs_df.withColumn("features", assemble_features(lexical.FEATURES))


def score_results(
    results_df: DataFrame, processed_products_df: DataFrame, model: Model
) -> DataFrame:
    """Score each result as the mean prediction over its `featurize_results` rows."""
    predictions_df = model.predict(featurize_results(results_df, processed_products_df))
    grouped = predictions_df.groupBy(
        "result_id", "search_id", "shown_at", "product_uid"
    )
    return grouped.agg(avg("prediction").alias("score"))


def rerank(scores_df: DataFrame, count: int) -> DataFrame:
    """Return the top `count` products per search, deduplicating products by keeping their highest score."""
    valid_df = scores_df.where(col("product_uid").isNotNull())
    product_scores_df = valid_df.groupBy("search_id", "product_uid").agg(
        F.max("score").alias("score")
    )
    top_df = top_n_per_group(
        product_scores_df,
        ["search_id"],
        [F.round("score", 6).desc(), "product_uid"],
        count,
    )
    return top_df.select("search_id", "place", "product_uid", "score")
