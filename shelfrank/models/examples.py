"""Labelled feature datasets with a train/test split."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, field, replace
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    lit,
    xxhash64,
)

from shelfrank.functions.holdout import Split, ValidationSplit
from shelfrank.sources.store import SharedScratchResource, compute_fingerprint

LABEL = "relevance"
# Columns that uniquely identify a row within a judgement.
_ROW_NUMBER_COLUMNS = ("brand_no", "attribute_no")


class Model(Protocol):
    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column to a DataFrame with a `features` column."""


def assemble_features(
    numeric_columns: Sequence[str], vector_columns: Sequence[str] = ()
) -> Column:
    """Build a feature array from the numeric columns (nulls become 0) followed by the vector columns' elements."""
    scalars = array(
        *(coalesce(col(name).cast("double"), lit(0.0)) for name in numeric_columns)
    )
    return concat(*([scalars] if numeric_columns else []), *vector_columns)


def split_flag_column(split: Split) -> Column:
    """Return a test-set flag to persist with a frequently read table, so `Examples` can skip rehashing each id."""
    return split.is_test(col("id")).alias(_split_flag_name(split))


def _split_flag_name(split: Split) -> str:
    return f"is_test_{compute_fingerprint(split)}"


@dataclass(frozen=True)
class Examples:
    """A DataFrame with id, relevance and a `features` array, plus the feature names.

    Rows are split by judgement id, so all feature tables and models share the same train/test split. Concurrent
    fits share one materialised copy of the training set through `training_copy`.
    """

    rows: DataFrame
    names: tuple[str, ...]
    split: Split = Split()
    training_copy: SharedScratchResource = field(
        default_factory=SharedScratchResource, init=False, repr=False, compare=False
    )

    @classmethod
    def of(
        cls,
        df: DataFrame,
        numeric_columns: Sequence[str] = (),
        vector_sizes: Mapping[str, int] | None = None,
    ) -> Examples:
        """Build examples using only the given columns as features; `vector_sizes` maps array columns to lengths."""
        vector_sizes = vector_sizes or {}
        element_names = (
            f"{column}_{index}"
            for column, size in vector_sizes.items()
            for index in range(size)
        )
        return cls(
            df.withColumn(
                "features", assemble_features(numeric_columns, list(vector_sizes))
            ),
            (*numeric_columns, *element_names),
        )

    def split_by(self, split: Split) -> Examples:
        return replace(self, split=split)

    def for_validation(self) -> Examples:
        """Return only the training rows, with their first fold held out as the test set."""
        return Examples(self.train, self.names, ValidationSplit(*astuple(self.split)))

    @cached_property
    def without_test_rows(self) -> Examples:
        """The training-only view passed to regressors to prevent test label leakage."""
        train_only = replace(self, rows=self.train)
        vars(train_only).update(
            train=self.train,
            training_copy=self.training_copy,
            _training_summary=self._training_summary,
        )
        return train_only

    @cached_property
    def train(self) -> DataFrame:
        return self.rows.where(~self._is_test)

    @cached_property
    def test(self) -> DataFrame:
        return self.rows.where(self._is_test)

    @property
    def _is_test(self) -> Column:
        flag_name = _split_flag_name(self.split)
        return (
            col(flag_name)
            if flag_name in self.rows.columns
            else self.split.is_test(col("id"))
        )

    @property
    def row_hash(self) -> Column:
        """The hash used for row sampling. Excludes features, whose floating-point values depend on summation order."""
        return xxhash64(
            "id", *(name for name in _ROW_NUMBER_COLUMNS if name in self.rows.columns)
        )

    @property
    def train_rows(self) -> int:
        return self._training_summary[0]

    @property
    def mean_label(self) -> float | None:
        """The mean label of the training set."""
        return self._training_summary[1]

    @cached_property
    def _training_summary(self) -> tuple[int, float | None]:
        return self.train.agg(count("*"), avg(LABEL)).first()
