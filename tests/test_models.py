"""Test regressors and their diagnostics against single-node reference implementations."""

import hashlib
from functools import cache

import numpy as np
import pandas as pd
import pytest

from shelfrank.functions.holdout import Split
from shelfrank.operators.lexical import FEATURES
from shelfrank.plans import diagnostics, modelling
from shelfrank.sources.schemas import JUDGEMENTS, SCHEMAS, SEARCH_RESULTS
from tests import naive
from tests.compare import assert_rows, defined
from tests.made_up import read_rows, write_tables


def to_feature_matrix(pdf, features=FEATURES):
    return pdf[list(features)].fillna(0).to_numpy(float)


def fit(train, features=FEATURES, penalty=0.1):
    coefficients, intercept = naive.fit_ridge(
        to_feature_matrix(train, features), train.relevance.to_numpy(), penalty
    )
    return lambda pdf: to_feature_matrix(pdf, features) @ coefficients + intercept


@cache
def labelled(data_dir) -> pd.DataFrame:
    """Return each row's text columns, lexical features, train/test assignment and ridge prediction."""
    pdf = defined(data_dir, "lexical_features").to_pandas()
    for name in ("processed_judgements", "holdout_split"):
        pdf = pdf.merge(defined(data_dir, name).to_pandas())
    return pdf.assign(prediction=fit(pdf[pdf.side == "train"])(pdf))


def load_train_test_split(data_dir):
    pdf = labelled(data_dir)
    return pdf[pdf.side == "train"], pdf[pdf.side == "test"]


def to_tuples(pdf):
    return list(
        pdf.astype(object).where(pdf.notna(), None).itertuples(index=False, name=None)
    )


def test_ridge_coefficients_and_predictions(spark, shop):
    train, test = load_train_test_split(shop)
    coefficients, intercept = naive.fit_ridge(
        to_feature_matrix(train), train.relevance.to_numpy()
    )
    expected = [*zip(FEATURES, coefficients), ("intercept", intercept)]
    assert_rows(
        modelling.ridge_coefficients(spark, shop).toArrow(), expected, tolerance=1e-7
    )
    predictions = to_tuples(test[["id", "brand_no", "relevance", "prediction"]])
    assert_rows(
        modelling.ridge_predictions(spark, shop).toArrow(), predictions, tolerance=1e-7
    )


def test_cross_validation(spark, shop):
    train, _ = load_train_test_split(shop)
    results = []
    for penalty in (0.01, 0.1, 1, 10, 100, 1000):
        for fold, val_fold in train.groupby(train.bucket % 5):
            train_folds = train.drop(val_fold.index)
            rmse = naive.rmse(
                fit(train_folds, penalty=penalty)(val_fold), val_fold.relevance
            )
            results.append(
                {
                    "penalty": penalty,
                    "fold": fold,
                    "fit": len(train_folds),
                    "held": len(val_fold),
                    "rmse": rmse,
                }
            )
    expected = pd.DataFrame(results)
    expected["mean"] = expected.groupby("penalty").rmse.transform("mean")
    assert_rows(
        modelling.ridge_cross_validation(spark, shop).toArrow(),
        to_tuples(expected),
        tolerance=1e-6,
    )


def is_held_out(pdf, test_percent, seed):
    return pdf.id.map(
        lambda row_id: int(hashlib.md5(f"{row_id}{seed}".encode()).hexdigest()[:8], 16)
        % 100
        < test_percent
    )


def test_ridge_uses_custom_test_percent_seed_and_penalty(spark, small):
    pdf = labelled(small)
    test = pdf[is_held_out(pdf, 50, 7)]
    expected = test[["id", "brand_no", "relevance"]].assign(
        prediction=fit(pdf.drop(test.index), penalty=30)(test)
    )
    actual_df = modelling.ridge_predictions(
        spark, small, penalty=30, split=Split(test_percent=50, seed=7)
    )
    assert_rows(actual_df.toArrow(), to_tuples(expected), tolerance=1e-7)


def test_errors_by_segment(spark, shop):
    _, test = load_train_test_split(shop)
    grade = (test.relevance + 0.5).astype(int)
    segments = {
        "brand": test.brand,
        "term_words": test.word_len_of_search_term,
        "grade": grade,
    }
    expected = [
        (dimension, str(segment), len(errors), errors.mean(), naive.rmse(errors, 0))
        for dimension, column in segments.items()
        for segment, errors in (test.prediction - test.relevance).groupby(column)
    ]
    assert_rows(
        diagnostics.error_by_segment(spark, shop).toArrow(), expected, tolerance=1e-7
    )


def test_ranking_ndcg(spark, shop):
    def compute_dcg(relevances):
        return sum(
            (relevance - 1) / np.log2(rank + 1)
            for rank, relevance in enumerate(list(relevances)[:10], 1)
        )

    _, test = load_train_test_split(shop)
    products = test.groupby(["search_term", "product_uid"], as_index=False)[
        ["relevance", "prediction"]
    ].mean()
    expected = []
    for query, group in products.round({"prediction": 6}).groupby("search_term"):
        dcg = compute_dcg(
            group.sort_values(
                ["prediction", "product_uid"], ascending=[False, True]
            ).relevance
        )
        ideal_dcg = compute_dcg(sorted(group.relevance, reverse=True))
        if len(group) > 1:
            expected.append(
                (
                    query,
                    len(group),
                    dcg,
                    ideal_dcg,
                    dcg / ideal_dcg if ideal_dcg else None,
                )
            )
    assert_rows(diagnostics.ranking_ndcg(spark, shop).toArrow(), expected)


def test_approx_quantiles_are_within_rank_error_bound(spark, shop):
    quantiles = diagnostics.approx_feature_quantiles(spark, shop).collect()
    assert len({row[:2] for row in quantiles}) == len(quantiles) == 14 * 6
    for feature, percentile, count, value in quantiles:
        values = np.sort(labelled(shop)[feature].dropna())
        assert count == len(values)
        assert (
            np.abs(np.flatnonzero(values == value) + 1 - count * percentile / 100).min()
            <= 0.001 * count + 1
        )


def test_boosted_stumps_match_exhaustive_reference(spark, small):
    pdf = labelled(small)
    is_train = (pdf.side == "train").to_numpy()
    labels = pdf.relevance.to_numpy()
    staged_predictions = naive.predict_boosted_stumps(
        to_feature_matrix(pdf), labels, is_train, 100
    )
    expected_curve = [
        (
            iteration,
            *(
                naive.rmse(predicted[mask], labels[mask])
                for mask in (is_train, ~is_train)
            ),
        )
        for iteration, predicted in enumerate(staged_predictions)
    ]
    assert_rows(
        modelling.boosting_learning_curve(spark, small).toArrow(), expected_curve
    )
    predictions = pdf.assign(prediction=staged_predictions[-1])[~is_train][
        ["id", "brand_no", "relevance", "prediction"]
    ]
    assert_rows(
        modelling.boosted_stump_predictions(spark, small).toArrow(),
        to_tuples(predictions),
    )


@pytest.mark.parametrize(
    ("job", "allowance"),
    [
        (modelling.forest_predictions, 1.0),
        (modelling.boosted_stump_predictions, 1.05),
        (modelling.deep_boosting_predictions, 1.05),
    ],
)
def test_tree_model_holdout_rmse_is_comparable_to_ridge(spark, medium, job, allowance):
    _, test = load_train_test_split(medium)
    actual = job(spark, medium).toPandas()
    assert sorted(zip(actual.id, actual.brand_no, actual.relevance)) == sorted(
        zip(test.id, test.brand_no, test.relevance)
    )
    assert naive.rmse(actual.prediction, actual.relevance) <= allowance * naive.rmse(
        test.prediction, test.relevance
    )


def test_forest_importance_ranks_word_overlap_first(spark, medium):
    ranked = sorted(modelling.forest_feature_importance(spark, medium).collect())
    assert {row.feature for row in ranked} == set(FEATURES)
    assert [row.importance for row in ranked] == sorted(
        (row.importance for row in ranked), reverse=True
    )
    assert sum(row.importance for row in ranked) == pytest.approx(1)
    assert ranked[0].feature.startswith(("ratio_", "word_in_"))
