"""Ridge regression from sufficient statistics.

A single pass over the data produces a small Gram matrix. These matrices are additive across groups, so the same
pass serves every penalty, fold and feature subset, and a streaming job can update a model incrementally.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from shelfrank.functions.holdout import NUM_FOLDS
from shelfrank.functions.vectors import array_literal, dot
from shelfrank.kernels.arrays import to_matrix
from shelfrank.models.examples import LABEL, Examples
from shelfrank.operators.reduction import sum_batches
from shelfrank.sources.reports import create_small_dataframe

DEFAULT_PENALTY = 0.1
# Unroll dot products up to this length: Spark generates code for explicit sums but interprets loops over arrays.
_MAX_INLINED_FEATURES = 32


@dataclass(frozen=True)
class RidgeModel:
    """Linear model with an intercept and one coefficient per feature. The intercept is None without training rows."""

    names: Sequence[str]
    coefficients: Sequence[float]
    intercept: float | None

    def predict(self, df: DataFrame) -> DataFrame:
        dot_product = dot(col("features"), array_literal(self.coefficients, "double"))
        if len(self.coefficients) <= _MAX_INLINED_FEATURES:
            terms = (
                f"get(features, {i}) * double('{coefficient}')"
                for i, coefficient in enumerate(self.coefficients)
            )
            dot_product = expr(" + ".join(["0D", *terms]))
        return df.withColumn(
            "prediction", lit(self.intercept).cast("double") + dot_product
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return (feature, coefficient) rows, including one for 'intercept'."""
        rows = [*zip(self.names, self.coefficients), ("intercept", self.intercept)]
        return create_small_dataframe(
            spark,
            [] if self.intercept is None else rows,
            "feature string, coefficient double",
        )


@dataclass(frozen=True)
class Moments:
    """The Gram matrix of [1, features, label] over a set of rows."""

    names: tuple[str, ...]
    sums: np.ndarray

    @classmethod
    def empty(cls, feature_names: Sequence[str]) -> Moments:
        return cls(
            tuple(feature_names),
            np.zeros((len(feature_names) + 2, len(feature_names) + 2)),
        )

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.names, self.sums + other.sums)

    @property
    def rows(self) -> int:
        return int(self.sums[0, 0])

    def only(self, feature_names: Sequence[str]) -> Moments:
        """Return the moments for a subset of the features."""
        indices = [0, *(1 + self.names.index(name) for name in feature_names), -1]
        return Moments(tuple(feature_names), self.sums[np.ix_(indices, indices)])

    def fit(self, penalty: float = DEFAULT_PENALTY) -> RidgeModel:
        """Minimise the sum of squared errors plus `penalty` times the squared coefficients, without feature scaling."""
        return self.linear_model(
            lambda xtx, xty: np.linalg.solve(xtx + penalty * np.eye(len(xty)), xty)
        )

    def linear_model(
        self, solver: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> RidgeModel:
        """Fit a linear model, using `solver` to compute the coefficients from the centred X'X and X'y."""
        if not self.rows:
            return RidgeModel(self.names, [0.0] * len(self.names), None)
        means = self.sums[0, 1:] / self.rows
        scatter = self.sums[1:, 1:] - self.rows * np.outer(means, means)
        coefficients = solver(scatter[:-1, :-1], scatter[:-1, -1])
        return RidgeModel(
            self.names,
            coefficients.tolist(),
            float(means[-1] - means[:-1] @ coefficients),
        )

    def rmse(self, model: RidgeModel) -> float | None:
        """Return the model's root mean squared error on the rows these moments summarise."""
        if not self.rows or model.intercept is None:
            return None
        residual_weights = np.array([model.intercept, *model.coefficients, -1])
        return float(
            np.sqrt(max(residual_weights @ self.sums @ residual_weights, 0) / self.rows)
        )


def compute_moments(
    df: DataFrame,
    feature_names: Sequence[str],
    group_column: Column | None = None,
    groups: int = 1,
) -> list[Moments]:
    """Compute the moments of each group, where `group_column` holds an index from 0 to `groups` - 1."""
    dim = len(feature_names) + 2

    def compute_gram_matrices(batch: pa.RecordBatch) -> np.ndarray:
        values = np.column_stack(
            [np.ones(batch.num_rows), to_matrix(batch["features"]), batch[LABEL]]
        )
        group_matrices = (values[batch["group"].to_numpy() == i] for i in range(groups))
        return np.array([matrix.T @ matrix for matrix in group_matrices])

    group_index = lit(0) if group_column is None else group_column.cast("int")
    gram_matrices = sum_batches(
        df.select("features", LABEL, group_index.alias("group")),
        compute_gram_matrices,
        (groups, dim, dim),
    )
    return [Moments(tuple(feature_names), matrix) for matrix in gram_matrices]


def fit_ridge(examples: Examples, penalty: float = DEFAULT_PENALTY) -> RidgeModel:
    return compute_moments(examples.train, examples.names)[0].fit(penalty)


def cross_validate(
    examples: Examples, penalties: Sequence[float], num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Run k-fold cross-validation in a single pass over the training set and return the RMSE per penalty and fold."""
    fold_moments = compute_moments(
        examples.train,
        examples.names,
        examples.split.bucket(col("id")) % num_folds,
        num_folds,
    )
    splits = []
    for fold, holdout in enumerate(fold_moments):
        train = sum(
            (moments for moments in fold_moments if moments is not holdout),
            Moments.empty(examples.names),
        )
        if holdout.rows and train.rows:
            splits.append((fold, train, holdout))
    rows = []
    for penalty in penalties:
        errors = [holdout.rmse(train.fit(penalty)) for _, train, holdout in splits]
        for (fold, train, holdout), error in zip(splits, errors):
            rows.append(
                (
                    float(penalty),
                    fold,
                    train.rows,
                    holdout.rows,
                    error,
                    sum(errors) / len(errors),
                )
            )
    schema = "penalty double, fold int, fit_rows long, fold_rows long, rmse double, mean_rmse double"
    return create_small_dataframe(examples.rows.sparkSession, rows, schema)
