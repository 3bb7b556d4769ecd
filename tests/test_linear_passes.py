"""Test that the repeated passes of a linear model grid search avoid rehashing IDs and looping over arrays."""

from shelfrank.functions.holdout import Split
from shelfrank.models.ridge import RidgeModel
from shelfrank.plans.modelling import FeatureFamily
from shelfrank.plans.workspace import Workspace


def get_optimized_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_materialized_split_is_reused_only_for_matching_params(spark, small):
    examples = FeatureFamily().examples(Workspace.open(spark, small))
    assert "md5" not in get_optimized_plan(examples.train) + get_optimized_plan(
        examples.test
    )
    for split in (Split(), Split(50, seed=3)):
        actual = examples.split_by(split)
        expected_df = examples.rows.where(split.is_test(examples.rows.id))
        assert sorted(actual.test.select("id").collect()) == sorted(
            expected_df.select("id").collect()
        )
        assert actual.train_rows + expected_df.count() == examples.rows.count()


def test_low_dimensional_linear_model_predicts_without_higher_order_functions(spark):
    features_df = spark.range(3).selectExpr("array(id * 1D, 0.1D, 1e300D) AS features")
    predictions_df = RidgeModel(("a", "b", "c"), [-2.0, 1 / 3, 1e-300], 0.5).predict(
        features_df
    )
    assert "lambda" not in get_optimized_plan(predictions_df)
    expected = [
        0.5 + (row_id * -2.0 + 0.1 * (1 / 3) + 1e300 * 1e-300) for row_id in range(3)
    ]
    assert [row.prediction for row in predictions_df.collect()] == expected
