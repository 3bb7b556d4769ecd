"""Spark ML estimators for the library's four regressors, usable on any DataFrame and in pipelines and tuning."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import asdict, fields

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    isnan,
    isnotnull,
    lit,
    nanvl,
    raise_error,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfrank.functions.holdout import Split
from shelfrank.functions.vectors import fill_null_vector
from shelfrank.ml.columns import as_double_array
from shelfrank.models.examples import LABEL, Examples
from shelfrank.models.regressors import Ridge, Stumps
from shelfrank.models.trees import DeepBoosting, Forest
from shelfrank.session import apply_runtime_defaults
from shelfrank.sources.store import Scratch

_REGRESSORS = {cls.__name__: cls for cls in (Forest, Ridge, Stumps, DeepBoosting)}


class _Stage(
    HasInputCols, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    def __init__(self, **params: object):
        super().__init__()
        self._setDefault(inputCols=["features"])
        self._set(**params)


class _Regression(_Stage, Estimator, HasLabelCol):
    """Base estimator that trains on all rows with a non-null, non-NaN label. If there are none, predictions are null.

    `inputCols` may be numeric columns, fixed-length arrays or ML vectors; nulls and NaNs are treated as 0. Each field
    of a subclass's regressor is exposed as a camelCase Param. Rows are sampled by a hash of `idCol`, or of the
    features and label if it is unset, so the model never depends on row order.
    """

    idCol = Param(
        Params._dummy(),
        "idCol",
        "what row samples are drawn by",
        TypeConverters.toString,
    )

    def __init_subclass__(cls, regressor: type):
        super().__init_subclass__()
        cls._regressor = regressor
        cls._fields = {
            re.sub("_(.)", lambda match: match[1].upper(), field.name): field
            for field in fields(regressor)
        }
        for name, field in cls._fields.items():
            setattr(
                cls,
                name,
                Param(Params._dummy(), name, f"{regressor.__name__}.{field.name}"),
            )

    def __init__(self, **params: object):
        super().__init__(**params)
        self._setDefault(
            **{name: field.default for name, field in self._fields.items()}
        )

    def _fit(self, dataset: DataFrame) -> RegressionModel:
        apply_runtime_defaults(dataset.sparkSession)
        regressor = self._regressor(
            **{
                field.name: self.getOrDefault(name)
                for name, field in self._fields.items()
            }
        )
        arrays = [col("parts")[i] for i in range(len(self.getInputCols()))]
        with Scratch(dataset.sparkSession) as scratch:
            labelled_df = scratch.keep(self._labelled(dataset))
            sizes = [
                size or 1
                for size in labelled_df.agg(
                    *(F.max(array_size(array)) for array in arrays)
                ).first()
            ]
            train_df = labelled_df.select(
                "id", LABEL, _assemble_features(arrays, self.getInputCols(), sizes)
            )
            feature_names = tuple(f"feature_{i}" for i in range(sum(sizes)))
            examples = Examples(train_df, feature_names, Split(test_percent=0))
            fitted = asdict(regressor.fit(examples)) if examples.train_rows else {}
        return self._copyValues(
            RegressionModel(
                regressor=self._regressor.__name__, sizes=sizes, fitted=fitted
            )
        )

    def _labelled(self, dataset: DataFrame) -> DataFrame:
        label = col(self.getLabelCol()).cast("double")
        arrays = [as_double_array(dataset, name) for name in self.getInputCols()]
        hash_columns = (
            [self.getOrDefault(self.idCol)]
            if self.isSet(self.idCol)
            else [label, *arrays]
        )
        df = dataset.select(xxhash64(*hash_columns), label, F.array(*arrays)).toDF(
            "id", LABEL, "parts"
        )
        return df.where(isnotnull(LABEL) & ~isnan(LABEL))


class ForestRegression(_Regression, regressor=Forest):
    """Random forest that by default considers every midpoint as a split candidate. See `Forest`."""


class RidgeRegression(_Regression, regressor=Ridge):
    """Least squares with L2 regularisation of strength `penalty`. The intercept is not penalised."""


class StumpRegression(_Regression, regressor=Stumps):
    """Gradient-boosted decision stumps with exact splits."""


class BoostingRegression(_Regression, regressor=DeepBoosting):
    """Deep gradient-boosted trees. See `DeepBoosting`."""


class RegressionModel(_Stage, Model):
    """Fitted model that adds or replaces `predictionCol`. Fails if an array's length differs from training."""

    regressor = Param(
        Params._dummy(), "regressor", "the kind of regressor", TypeConverters.toString
    )
    sizes = Param(
        Params._dummy(),
        "sizes",
        "how many numbers each input column holds",
        TypeConverters.toListInt,
    )
    fitted = Param(
        Params._dummy(),
        "fitted",
        "the coefficients or trees; empty without training rows",
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if not (fitted := self.getOrDefault(self.fitted)):
            return dataset.withColumn(self.getPredictionCol(), lit(None).cast("double"))
        model = _REGRESSORS[self.getOrDefault(self.regressor)]().load(fitted)
        names = self.getInputCols()
        features = _assemble_features(
            [as_double_array(dataset, name) for name in names],
            names,
            self.getOrDefault(self.sizes),
        )
        # Nest the input columns in a struct to avoid name collisions with the model's columns.
        scored_df = model.predict(dataset.select(struct("*").alias("row"), features))
        scored_df = scored_df.select("row.*", col("prediction").alias(self.uid))
        return scored_df.withColumn(self.getPredictionCol(), col(self.uid)).drop(
            self.uid
        )


def _assemble_features(
    arrays: Sequence[Column], names: Sequence[str], sizes: Sequence[int]
) -> Column:
    def validate_and_fill(array: Column, name: str, size: int) -> Column:
        size_error = raise_error(f"{name} must hold {size} numbers in every row")
        return when(array_size(array) != size, size_error).otherwise(
            fill_null_vector(array, size, "double")
        )

    features = concat(*map(validate_and_fill, arrays, names, sizes))
    zero = lit(0.0)
    return transform(features, lambda x: nanvl(coalesce(x, zero), zero)).alias(
        "features"
    )
