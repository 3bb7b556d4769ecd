"""Isotonic calibration for any regressor, fitted on its training predictions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, count

from shelfrank.models.examples import LABEL, Examples, Model
from shelfrank.models.regressors import Ridge, StorableRegressor


@dataclass(frozen=True)
class CalibratedModel:
    """Calibrates rounded base predictions by linear interpolation over (knots, levels), clamped at both ends."""

    base: Model
    decimals: int
    knots: Sequence[float]
    levels: Sequence[float]

    def predict(self, df: DataFrame) -> DataFrame:
        knots = np.array(self.knots)
        levels = np.array(self.levels)
        raw_df = self.base.predict(df)

        @arrow_udf("double")
        def calibrate(predictions: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(predictions.to_numpy(zero_copy_only=False), knots, levels),
                from_pandas=True,
            )

        return (
            raw_df.withColumn(
                "prediction", calibrate(F.round("prediction", self.decimals))
            )
            if self.knots
            else raw_df
        )


@dataclass(frozen=True)
class Calibrated:
    """Isotonic regression of the label on another regressor's predictions, rounded to `decimals` places.

    Rows are pre-aggregated by rounded prediction, so the fit sees one weighted row per value and has no hot keys.
    """

    regressor: StorableRegressor = Ridge()
    decimals: int = 6

    def fit(self, examples: Examples) -> CalibratedModel:
        base_model = self.regressor.fit(examples)
        if not examples.train_rows:
            return CalibratedModel(base_model, self.decimals, [], [])
        grouped = base_model.predict(examples.train).groupBy(
            F.round("prediction", self.decimals).alias("features")
        )
        points_df = grouped.agg(avg(LABEL).alias("label"), count("*").alias("rows"))
        isotonic = IsotonicRegression(weightCol="rows").fit(points_df)
        return CalibratedModel(
            base_model,
            self.decimals,
            isotonic.boundaries.tolist(),
            isotonic.predictions.tolist(),
        )

    def load(self, state: dict) -> CalibratedModel:
        return CalibratedModel(**state | {"base": self.regressor.load(state["base"])})
