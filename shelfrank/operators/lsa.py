"""Latent semantic analysis (LSA): truncated SVD of one field's term weights."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    inline,
    isnotnull,
    isnull,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
)

from shelfrank.operators.bundles import iter_member_vectors, explode_bundles
from shelfrank.operators.partitioning import skew_aware_join, top_n_per_group
from shelfrank.operators.svd import Decomposition, truncated_svd
from shelfrank.operators.tfidf import TERM_LENGTHS
from shelfrank.sources.reports import create_small_dataframe
from shelfrank.sources.store import Scratch


@dataclass(frozen=True)
class LsaConfig:
    """LSA settings: n-gram lengths, number of components and random seed."""

    term_lengths: tuple[int, ...] = TERM_LENGTHS
    components: int = 100
    seed: int = 2019


def scale_rows_by_copies(
    weights_df: DataFrame, index_col: str, value_col: str
) -> DataFrame:
    """Return matrix entries with one matrix row per `text_id`, scaled by the square root of `copies`.

    The singular values and right singular vectors are identical to those of the matrix with duplicate rows.
    """
    return weights_df.select(
        "text_id", index_col, col(value_col) * sqrt("copies")
    ).toDF("row", "column", "value")


def get_text_projections(
    decomposition: Decomposition, texts_df: DataFrame
) -> DataFrame:
    """Return `text_key` and `vector` for each text, undoing the scaling from `scale_rows_by_copies`."""
    projections_df = decomposition.projections.withColumnRenamed("id", "text_id").join(
        texts_df, "text_id"
    )
    return projections_df.select(
        "text_key", transform("vector", lambda x: x / sqrt("copies")).alias("vector")
    )


def fit_latent_space(
    docs_df: DataFrame,
    weights_df: DataFrame,
    field: str,
    config: LsaConfig,
    scratch: Scratch,
) -> DataFrame:
    """Fit a `LatentSpace` table for one field of the `tfidf` tables. Save it before `scratch` is cleaned up."""
    field_filter = col("field") == field
    entries_df = scale_rows_by_copies(
        weights_df.where(field_filter), "term_id", "weight"
    )
    svd = truncated_svd(entries_df, config.components, config.seed, scratch)
    singular_values_df = create_small_dataframe(
        docs_df.sparkSession, [(svd.singular_values,)], "vector array<double>"
    )
    parts = (
        get_text_projections(svd, docs_df.where(field_filter)),
        svd.direction_bundles,
        singular_values_df,
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model: a `vector` per `text_key`, the `bundles` of all term IDs, and one row of singular values."""

    field: str
    components: int
    table: DataFrame

    def text_vectors(self) -> DataFrame:
        """Return `text_key` and `vector` for every fitted text with at least one term."""
        return self.table.where(isnotnull("text_key")).select("text_key", "vector")

    def directions(self) -> DataFrame:
        """Return `term_id` and `vector` for every fitted term."""
        return explode_bundles(self._bundles()).withColumnRenamed("id", "term_id")

    def _bundles(self) -> DataFrame:
        return self.table.where(isnotnull("id")).select(
            col("id").alias("bundle"), "vector", "members", "factors"
        )

    def project(self, weights_df: DataFrame) -> DataFrame:
        """Project new texts from their TF-IDF weights, returning `text_key` and `vector`."""
        field_weights_df = weights_df.where(col("field") == self.field)
        coordinates = ", ".join(
            f"sum(weight * factor * vector[{axis}])" for axis in range(self.components)
        )
        bundles_df = self._bundles()
        exploded_members = inline(arrays_zip("members", "factors")).alias(
            "term_id", "factor"
        )
        terms_df = skew_aware_join(
            field_weights_df,
            bundles_df.select("bundle", exploded_members),
            ["term_id"],
            "text_key",
            "inner",
        )
        terms_df = skew_aware_join(
            terms_df,
            bundles_df.select("bundle", "vector"),
            ["bundle"],
            "text_key",
            "inner",
        )
        return terms_df.groupBy("text_key").agg(
            expr(f"array({coordinates})").alias("vector")
        )

    def concepts(
        self, docs_df: DataFrame, terms_df: DataFrame, term_count: int = 10
    ) -> DataFrame:
        """Return each component's singular value, share of the field's energy and top-weighted terms."""
        is_nonempty_doc = (col("field") == self.field) & (size("terms") > 0)
        total_energy = (
            docs_df.where(is_nonempty_doc).agg(F.sum("copies")).first()[0] or 1
        )
        singular_values = enumerate(
            self.table.where(isnull("text_key") & isnull("id")).first().vector, 1
        )
        components_df = create_small_dataframe(
            terms_df.sparkSession,
            (
                (self.field, component, value, value**2 / total_energy)
                for component, value in singular_values
            ),
            "field string, component int, singular_value double, energy_share double",
        )
        candidates_df = _top_weighted_terms(self._bundles(), term_count).join(
            terms_df.where(col("field") == self.field), "term_id"
        )
        top_terms_df = (
            top_n_per_group(
                candidates_df, ["component"], [desc("size"), "term"], term_count
            )
            .groupBy("component")
            .agg(
                sort_array(collect_list(struct("place", "term")))["term"].alias(
                    "top_terms"
                )
            )
        )
        top_terms = coalesce("top_terms", array()).alias("top_terms")
        return components_df.join(top_terms_df, "component", "left").select(
            *components_df.columns, top_terms
        )


def _top_weighted_terms(bundles_df: DataFrame, count: int) -> DataFrame:
    """Return the top `count` terms by absolute weight per batch and component, including ties."""

    def select_top_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors in iter_member_vectors(batches):
            magnitudes = np.abs(vectors).round(12)
            cutoff_index = max(len(magnitudes) - count, 0)
            term_indices, components = np.nonzero(
                (
                    magnitudes
                    >= np.partition(magnitudes, cutoff_index, axis=0)[cutoff_index]
                )
                & (magnitudes > 0)
            )
            yield pa.record_batch(
                {
                    "component": components.astype(np.int32) + 1,
                    "term_id": ids.take(term_indices),
                    "size": magnitudes[term_indices, components],
                }
            )

    return bundles_df.mapInArrow(
        select_top_terms, "component int, term_id long, size double"
    )
