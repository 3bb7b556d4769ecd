"""Feature drift between a linear model's training data and live data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, get, lit, posexplode, when

from shelfrank.functions.vectors import array_literal
from shelfrank.models.ridge import RidgeModel
from shelfrank.operators.partitioning import add_running_totals
from shelfrank.sources.store import Scratch

_DATASET_NAMES = ("train", "live")


def compute_feature_drift(
    train_df: DataFrame, live_df: DataFrame, model: RidgeModel, scratch: Scratch
) -> DataFrame:
    """Return both datasets' row counts and means and three drift metrics per feature; no rows if either is empty.

    `distance` is the exact Kolmogorov-Smirnov statistic, `outside_rows` counts live rows outside the training range,
    and `score_shift` is the feature's contribution to the change in mean prediction. Rows are pre-aggregated by
    value, and each feature's running totals are distributed across tasks, so this scales to any cardinality.
    """
    df = train_df.select("features", lit("train").alias("side")).union(
        live_df.select("features", lit("live"))
    )
    grouped = df.select(
        "side", posexplode("features").alias("number", "value")
    ).groupBy("number", "value")
    counts_df = grouped.agg(
        *(count_if(col("side") == name).alias(name) for name in _DATASET_NAMES)
    )
    cumulative_df = add_running_totals(
        counts_df, "number", "value", _DATASET_NAMES, scratch
    ).where("train_total > 0 AND live_total > 0")

    def compute_ecdf(dataset_name: str) -> Column:
        return col(f"{dataset_name}_so_far") / col(f"{dataset_name}_total")

    is_out_of_range = (col("train_so_far") == 0) | (
        col("train_so_far") - col("train") == col("train_total")
    )
    metrics_df = cumulative_df.groupBy("number").agg(
        *(F.sum(name).alias(f"{name}_rows") for name in _DATASET_NAMES),
        *(
            (F.sum(col(name) * col("value")) / F.sum(name)).alias(f"{name}_mean")
            for name in _DATASET_NAMES
        ),
        F.max(F.abs(compute_ecdf("train") - compute_ecdf("live"))).alias("distance"),
        F.sum(when(is_out_of_range, col("live")).otherwise(0)).alias("outside_rows"),
    )
    coefficient = get(array_literal(model.coefficients, "double"), "number")
    return metrics_df.select(
        get(array_literal(model.names, "string"), "number").alias("feature"),
        *metrics_df.columns[1:],
        (coefficient * (col("live_mean") - col("train_mean"))).alias("score_shift"),
    )
