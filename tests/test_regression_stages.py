"""Test the regressors as Spark ML estimators on synthetic data."""

import numpy as np
import pytest

from shelfrank.ml.regression import RidgeRegression
from shelfrank.sources.reports import create_small_dataframe

COLUMN_PARAMS = {
    "inputCols": ["number", "features", "vector"],
    "predictionCol": "score",
}


SINGLE_EXACT_TREE_PARAMS = {
    "trees": 1,
    "depth": 3,
    "learningRate": 1.0,
    "subsample": 1.0,
    "leastLeafRows": 1,
    "exact": True,
}


def test_ridge_zero_fills_missing_features_skips_missing_labels_and_rejects_size_mismatch(
    spark,
):
    schema = "label double, features array<double>"
    nan = float("nan")
    rows = [
        (1.0, None),
        (1.0, [None]),
        (1.0, [nan]),
        (3.0, [1.0]),
        (3.0, [1.0]),
        (None, [2.0]),
        (nan, [3.0]),
    ]
    df = create_small_dataframe(spark, rows, schema)
    ridge = RidgeRegression(penalty=1e-9)
    model = ridge.fit(df)
    assert [row.prediction for row in model.transform(df).collect()] == pytest.approx(
        [1, 1, 1, 3, 3, 5, 7]
    )
    assert {
        row.prediction for row in ridge.fit(df.limit(0)).transform(df).collect()
    } == {None}
    with pytest.raises(Exception, match="features must hold 1 numbers"):
        model.transform(
            create_small_dataframe(spark, [(1.0, [1.0, 2.0])], schema)
        ).collect()
