"""Jobs that fit regressors on the lexical features and evaluate them on the held-out judgements."""

from __future__ import annotations

import statistics
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.functions.holdout import NUM_BUCKETS, Split
from shelfrank.models import evaluation, ridge
from shelfrank.models.calibration import Calibrated
from shelfrank.models.elastic_net import ElasticNet
from shelfrank.models.examples import LABEL, Examples, split_flag_column
from shelfrank.models.regressors import Regressor, Regressors, Ridge, Stumps
from shelfrank.models.stumps import fit_stumps, learning_curve
from shelfrank.models.trees import DeepBoosting, Forest
from shelfrank.operators import assemble, fuzzy, lexical, pooling
from shelfrank.operators.assemble import ROW_KEY
from shelfrank.plans.stages import rows, terms, vectors
from shelfrank.plans.study import Study
from shelfrank.plans.workspace import Workspace
from shelfrank.session import run_concurrently
from shelfrank.sources.reports import create_small_dataframe
from shelfrank.sources.schemas import ATTRIBUTES, JUDGEMENTS, SAVED_VECTORS

FEATURE_FAMILIES = {
    "lexical": lexical.FEATURES,
    "edit": tuple(name for name in fuzzy.FEATURES if name != "sim_term_desc_partial"),
    "tfidf": tuple(terms.COSINE_COLUMNS.values()),
    "vector": pooling.FEATURES,
}
LINEAR_REGRESSORS: Regressors = {
    "ridge": Ridge(),
    "elastic_net": ElasticNet(),
    "calibrated_ridge": Calibrated(Ridge()),
}


@dataclass(frozen=True)
class FeatureFamily:
    """A subset of the pair features, used as a study representation. The train/test flag for `split` is stored with them."""

    names: tuple[str, ...] = sum(FEATURE_FAMILIES.values(), ())
    split: Split = Split()
    reads: ClassVar = (*terms.WEIGHED, SAVED_VECTORS)

    def examples(self, workspace: Workspace) -> Examples:
        def build() -> DataFrame:
            stages = (
                rows.lexical_table,
                rows.fuzzy_table,
                terms.cosine_table,
                vectors.saved_vector_table,
            )
            tables = run_concurrently(
                workspace.spark, lambda stage: stage(workspace), stages
            )
            joined = reduce(
                lambda left, right: left.join(right.drop(LABEL), list(ROW_KEY)), tables
            )
            return joined.select(
                *ROW_KEY, LABEL, *FeatureFamily.names, split_flag_column(self.split)
            )

        return Examples.of(
            workspace.stage("pair_features", self.reads, build, self.split), self.names
        )


def _load_examples(spark: SparkSession, data_dir: str, split: Split) -> Examples:
    return rows.lexical_examples(Workspace.open(spark, data_dir)).split_by(split)


def _predict_test_rows(examples: Examples, regressor: Regressor) -> DataFrame:
    return (
        regressor.fit(examples)
        .predict(examples.test)
        .select(*ROW_KEY, LABEL, "prediction")
    )


def holdout_split(
    spark: SparkSession, data_dir: str, split: Split = Split()
) -> DataFrame:
    """Return each judgement's hash bucket and train/test assignment in the split shared by all models (70/30 by default)."""
    judgements = Workspace.open(spark, data_dir).source(JUDGEMENTS)
    key = col("id")
    return judgements.select(
        key, split.bucket(key).alias("bucket"), split.side(key).alias("side")
    )


def mean_baseline_rmse(
    spark: SparkSession, data_dir: str, split: Split = Split()
) -> DataFrame:
    """Compute the RMSE of always predicting the mean training label, the baseline every model must beat."""
    workspace = Workspace.open(spark, data_dir)
    judgements_with_counts = assemble.with_row_counts(
        workspace.source(JUDGEMENTS), workspace.source(ATTRIBUTES)
    )
    return evaluation.mean_baseline(judgements_with_counts, split)


def ridge_coefficients(
    spark: SparkSession,
    data_dir: str,
    penalty: float = ridge.DEFAULT_PENALTY,
    split: Split = Split(),
) -> DataFrame:
    """Fit a ridge regression on the lexical features and return its intercept and coefficients."""
    return ridge.fit_ridge(_load_examples(spark, data_dir, split), penalty).table(spark)


def ridge_predictions(
    spark: SparkSession,
    data_dir: str,
    penalty: float = ridge.DEFAULT_PENALTY,
    split: Split = Split(),
) -> DataFrame:
    """Predict relevance on the test set with ridge regression."""
    return _predict_test_rows(_load_examples(spark, data_dir, split), Ridge(penalty))


def forest_predictions(
    spark: SparkSession,
    data_dir: str,
    forest: Forest = Forest(),
    split: Split = Split(),
) -> DataFrame:
    """Predict relevance on the test set with a random forest (100 trees by default)."""
    return _predict_test_rows(_load_examples(spark, data_dir, split), forest)


def boosted_stump_predictions(
    spark: SparkSession,
    data_dir: str,
    stumps: Stumps = Stumps(),
    split: Split = Split(),
) -> DataFrame:
    """Predict relevance on the test set with boosted decision stumps (100 by default)."""
    return _predict_test_rows(_load_examples(spark, data_dir, split), stumps)


def deep_boosting_predictions(
    spark: SparkSession,
    data_dir: str,
    boosting: DeepBoosting = DeepBoosting(),
    split: Split = Split(),
) -> DataFrame:
    """Predict relevance on the test set with boosted trees (100 trees of depth 7 by default)."""
    return _predict_test_rows(_load_examples(spark, data_dir, split), boosting)


def boosting_learning_curve(
    spark: SparkSession,
    data_dir: str,
    stumps: Stumps = Stumps(),
    split: Split = Split(),
) -> DataFrame:
    """Compute the training and test error after each boosted stump, to show where the error plateaus."""
    examples = _load_examples(spark, data_dir, split)
    return learning_curve(
        fit_stumps(examples, **asdict(stumps)), examples, stumps.trees
    )


def ridge_cross_validation(
    spark: SparkSession,
    data_dir: str,
    penalties: Sequence[float] = (0.01, 0.1, 1, 10, 100, 1000),
    split: Split = Split(),
) -> DataFrame:
    """Evaluate each ridge penalty with five-fold cross-validation on the training set."""
    return ridge.cross_validate(_load_examples(spark, data_dir, split), penalties)


def forest_feature_importance(
    spark: SparkSession,
    data_dir: str,
    forest: Forest = Forest(),
    split: Split = Split(),
) -> DataFrame:
    """Rank the lexical features by their share of the random forest's total split gain."""
    examples = _load_examples(spark, data_dir, split)
    gains = forest.fit(examples).gains if examples.train_rows else []
    ranked = sorted(zip(examples.names, gains), key=lambda entry: -entry[1])
    importances = (
        (rank, name, gain / (sum(gains) or 1))
        for rank, (name, gain) in enumerate(ranked, 1)
    )
    return create_small_dataframe(
        spark, importances, "place int, feature string, importance double"
    )


def _compute_family_errors(train: ridge.Moments, test: ridge.Moments) -> list[tuple]:
    """Return (name, feature count, training RMSE, test RMSE) for each feature family and for all combined."""
    results = []
    for family, names in {**FEATURE_FAMILIES, "all": train.names}.items():
        model = train.only(names).fit()
        results.append(
            (
                family,
                len(names),
                train.only(names).rmse(model),
                test.only(names).rmse(model),
            )
        )
    return results


def feature_family_comparison(
    spark: SparkSession, data_dir: str, split: Split = Split()
) -> DataFrame:
    """Compare the ridge RMSE of each pair feature family on its own and of all families combined."""
    examples = FeatureFamily().examples(Workspace.open(spark, data_dir))
    split_moments = ridge.compute_moments(
        examples.rows, examples.names, split.is_test(col("id")), groups=2
    )
    schema = "family string, feature_count int, train_rmse double, test_rmse double"
    return create_small_dataframe(spark, _compute_family_errors(*split_moments), schema)


def custom_regressor_grid(
    spark: SparkSession,
    data_dir: str,
    regressors: Regressors = LINEAR_REGRESSORS,
    split: Split = Split(),
) -> DataFrame:
    """Evaluate each regressor on each feature family. Defaults to ridge, elastic net and calibrated ridge."""
    workspace = Workspace.open(spark, data_dir)
    families = {
        name: FeatureFamily(names, split)
        for name, names in {**FEATURE_FAMILIES, "all": FeatureFamily.names}.items()
    }
    grid = Study(workspace, families, regressors, split).run()

    def build_metrics_row(grid_key: tuple[str, str]) -> tuple:
        (model, errors, *_), train = (
            grid[grid_key],
            families[grid_key[0]].examples(workspace).split_by(split).train,
        )
        train_rmse = model.predict(train).agg(evaluation.rmse()).first()[0]
        return *grid_key, errors.train_rows, errors.test_rows, train_rmse, errors.rmse

    fitted_keys = [
        grid_key
        for grid_key, fit_result in grid.items()
        if fit_result.errors.train_rows
    ]
    schema = "family string, model string, train_rows long, test_rows long, train_rmse double, test_rmse double"
    result = create_small_dataframe(
        spark, run_concurrently(spark, build_metrics_row, fitted_keys), schema
    )
    workspace.report("regressor_grid", result, len(grid))
    return result


def family_ranking_stability(
    spark: SparkSession,
    data_dir: str,
    test_percents: Sequence[int] = (10, 30, 50),
    seeds: Sequence[int] = range(10),
) -> DataFrame:
    """Summarize each family's test RMSE and mean rank over repeated splits, to check that the ranking is stable.

    Moments are aggregated by hash bucket in one pass per seed, then reused for every test percentage.
    """
    workspace = Workspace.open(spark, data_dir)
    examples = FeatureFamily().examples(workspace)
    results_by_group = defaultdict(list)

    def compute_bucket_moments(seed: int) -> list[ridge.Moments]:
        return ridge.compute_moments(
            examples.rows,
            examples.names,
            Split(seed=seed).bucket(col("id")),
            NUM_BUCKETS,
        )

    empty_moments = ridge.Moments.empty(examples.names)
    for buckets in run_concurrently(spark, compute_bucket_moments, seeds):
        for percent in test_percents:
            train = sum(buckets[percent:], empty_moments)
            test = sum(buckets[:percent], empty_moments)
            errors = (
                _compute_family_errors(train, test) if train.rows and test.rows else []
            )
            for rank, (family, *_, test_rmse) in enumerate(
                sorted(errors, key=lambda row: (round(row[3], 6), row[0])), 1
            ):
                results_by_group[family, percent].append((test.rows, test_rmse, rank))

    def summarize(
        test_rows: Sequence[int], errors: Sequence[float], ranks: Sequence[int]
    ) -> tuple:
        dispersion = (
            min(errors),
            max(errors),
            statistics.stdev(errors) if len(errors) > 1 else None,
        )
        return (
            len(errors),
            sum(test_rows),
            statistics.fmean(errors),
            *dispersion,
            statistics.fmean(ranks),
        )

    metric_fields = "".join(
        f", {name} double"
        for name in ("mean_rmse", "min_rmse", "max_rmse", "std_rmse", "mean_place")
    )
    summaries = (
        (*group, *summarize(*zip(*group_results)))
        for group, group_results in sorted(results_by_group.items())
    )
    result = create_small_dataframe(
        spark,
        summaries,
        f"family string, test_percent int, split_count int, test_rows long{metric_fields}",
    )
    workspace.report("family_ranking", result)
    return result
