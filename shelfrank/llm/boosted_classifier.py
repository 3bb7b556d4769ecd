"""Gradient-boosted trees for binary classification, trained with Spark aggregations and scored as a Spark expression.

Trees grow level-wise from gradient histograms of the logistic loss (Chen and Guestrin, 2016). Each level takes one
aggregation over all examples and yields one row per node, feature and bin, regardless of the number of examples.
Bin counts and gradient sums are exact, so the model is independent of file layout and cluster configuration.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    get,
    isnotnull,
    lit,
    log2,
    posexplode,
    rint,
    signum,
    struct,
)

from shelfrank.sources.store import Scratch

_GRID_CELLS_PER_OCTAVE = 64
# Gradients are rounded to multiples of this step so that their sums do not depend on aggregation order.
_QUANTIZATION_STEP = 2.0**-20


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters: quantile `bins` per feature, L2 `penalty` on leaf values, minimum split gain `least_gain`."""

    trees: int = 12
    depth: int = 3
    rate: float = 0.5
    bins: int = 32
    penalty: float = 1.0
    least_gain: float = 1.0


class Split(NamedTuple):
    feature: str
    threshold: float


@dataclass
class Tree:
    """A decision tree rooted at node 1. At node n, values <= the threshold go to node 2n and all others to 2n + 1."""

    splits: dict[int, Split] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_values: Mapping[int, float] | None = None, node: int = 1) -> str:
        """Return a SQL expression for a row's leaf value, or for its leaf ID if `leaf_values` is None."""
        if node not in self.splits:
            return str(node) if leaf_values is None else f"{leaf_values[node]!r}D"
        feature, threshold = self.splits[node]
        return f"if(`{feature}` <= {threshold!r}D, {self.sql(leaf_values, 2 * node)}, {self.sql(leaf_values, 2 * node + 1)})"


@dataclass
class BoostedClassifier:
    log_odds: float
    trees: list[Tree]

    def probability(self) -> Column:
        """Return the positive-class probability. Rows must have the feature columns used in training."""
        margin = " + ".join(
            [f"{self.log_odds!r}D", *(tree.sql(tree.values) for tree in self.trees)]
        )
        return expr(f"1 / (1 + exp(-({margin})))")


def fit_classifier(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    params: BoostingParams = BoostingParams(),
) -> BoostedClassifier:
    """Fit a classifier on all rows with a non-null Boolean label. If there are none, the model predicts 0.5.

    Null features are treated as greater than every threshold. Training stops early when no split has enough gain.
    """
    with Scratch(train_df.sparkSession) as scratch:
        values = array(*(col(name).cast("double") for name in feature_cols)).alias(
            "values"
        )
        train_df = scratch.keep(
            train_df.where(isnotnull(label_col)).select(
                values, col(label_col).cast("int").alias("y")
            )
        )
        count, positives = train_df.agg(F.count("*"), count_if(col("y") == 1)).first()
        thresholds = _compute_bin_thresholds(train_df, params.bins)

        # Round each value up to its bin threshold, then collapse identical feature vectors into one weighted row.
        binned_cols = (
            _round_up_to_threshold(col("values")[index], thresholds[index]).alias(name)
            for index, name in enumerate(feature_cols)
        )
        weights = struct(
            F.count("*").alias("rows"), F.sum("y").alias("positives")
        ).alias(label_col)
        binned_df = scratch.keep(train_df.groupBy(*binned_cols).agg(weights))

        model = BoostedClassifier(
            math.log((positives + 0.5) / (count - positives + 0.5)), []
        )
        for _ in range(params.trees):
            tree = _grow_tree(binned_df, feature_cols, col(label_col), model, params)
            if not tree.splits:
                break
            model.trees.append(tree)
        return model


def _compute_bin_thresholds(
    train_df: DataFrame, num_bins: int
) -> defaultdict[int, list[float]]:
    """Choose thresholds from each feature's observed values that give roughly equal-frequency bins.

    Values are counted on a fixed logarithmic grid, which bounds the data collected to the driver.
    """
    value = col("value")
    values_df = train_df.select(posexplode("values").alias("feature", "value")).where(
        F.abs(value) < math.inf
    )
    grid_cells = values_df.groupBy(
        "feature", signum(value), floor(_GRID_CELLS_PER_OCTAVE * log2(F.abs(value)))
    )
    counts_df = grid_cells.agg(
        F.max(value).alias("top"), F.count("*").alias("rows")
    ).select("feature", "top", "rows")
    thresholds = defaultdict(list)
    for feature, feature_rows in groupby(sorted(counts_df.collect()), itemgetter(0)):
        _, upper_bounds, counts = zip(*feature_rows)
        # Cap counts so that a very frequent value takes one bin and leaves the rest for other values.
        max_count = sum(counts) / num_bins
        cumulative = list(accumulate(min(count, max_count) for count in counts))
        quantiles = [
            upper_bounds[bisect_left(cumulative, i * cumulative[-1] / num_bins)]
            for i in range(1, num_bins)
        ]
        thresholds[feature] = (
            quantiles if len(upper_bounds) > num_bins else list(upper_bounds)
        )
    return thresholds


def _quantize(value: Column) -> Column:
    return rint(value / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


def _round_up_to_threshold(value: Column, thresholds: list[float]) -> Column:
    threshold_array = expr(
        f"array({', '.join(f'{threshold!r}D' for threshold in sorted(set(thresholds)))})"
    )
    upper_bounds = F.filter(
        threshold_array.cast("array<double>"), lambda threshold: threshold >= value
    )
    return coalesce(get(upper_bounds, 0), lit(math.inf))


def _grow_tree(
    binned_df: DataFrame,
    feature_cols: Sequence[str],
    weights: Column,
    model: BoostedClassifier,
    params: BoostingParams,
) -> Tree:
    tree, frontier = Tree(), [1]
    row_count = col("weights.rows")
    positives = col("weights.positives")
    probability = col("probability")
    for _ in range(params.depth):
        histogram_df = (
            binned_df.select(
                expr(tree.sql()).alias("node"),
                _quantize(model.probability()).alias("probability"),
                weights.alias("weights"),
                array(*feature_cols).alias("values"),
            )
            .where(col("node").isin(frontier))
            .select("*", posexplode("values").alias("feature", "value"))
            .groupBy("node", "feature", "value")
            .agg(
                F.sum(positives - row_count * probability),
                F.sum(row_count * _quantize(probability * (1 - probability))),
            )
        )
        histograms = defaultdict(lambda: defaultdict(list))
        for node, feature, *bin_stats in sorted(histogram_df.collect()):
            histograms[node][feature_cols[feature]].append(bin_stats)
        for node, node_histograms in histograms.items():
            _split_node(tree, node, node_histograms, params)
        frontier = [
            2 * node + side
            for node in frontier
            if node in tree.splits
            for side in (0, 1)
        ]
        if not frontier:
            break
    return tree


def _split_node(
    tree: Tree,
    node: int,
    histograms: Mapping[str, list[list[float]]],
    params: BoostingParams,
) -> None:
    """Apply the node's best split if it exceeds the minimum gain. Histogram bins are (threshold, gradient, hessian)."""
    best_gain = params.least_gain
    for feature, bins in histograms.items():
        thresholds, gradients, hessians = zip(*bins)
        total_gradient = sum(gradients)
        total_hessian = sum(hessians)
        parent_score = total_gradient**2 / (total_hessian + params.penalty)
        for threshold, gradient, hessian in zip(
            thresholds[:-1], accumulate(gradients), accumulate(hessians)
        ):
            left = gradient / (hessian + params.penalty)
            right = (total_gradient - gradient) / (
                total_hessian - hessian + params.penalty
            )
            gain = left * gradient + right * (total_gradient - gradient) - parent_score
            # Treat gains that differ only by floating-point error as ties, and keep the first split.
            if gain > best_gain * (1 + 1e-9):
                best_gain, tree.splits[node] = gain, Split(feature, threshold)
                tree.values |= {
                    2 * node: params.rate * left,
                    2 * node + 1: params.rate * right,
                }
