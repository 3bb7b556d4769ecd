"""Compact vector tables that store scalar multiples of the same vector as a single row, called a bundle.

`members` holds the member ids. Each member's vector is the bundle's vector scaled by its entry in `factors`.
The bundle's id is the id of one of its members.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit

from shelfrank.kernels.arrays import to_list_array, to_matrix

VECTOR_SCHEMA = "id long, vector array<double>"
BUNDLE_SCHEMA = f"{VECTOR_SCHEMA}, members array<long>, factors array<double>"

_MEMBERS_PER_BATCH = 10_000


def to_singleton_bundles(vectors_df: DataFrame) -> DataFrame:
    """Convert each (id, vector) row to a single-member bundle."""
    return vectors_df.select(
        "id", "vector", array("id").alias("members"), array(lit(1.0)).alias("factors")
    )


def iter_member_vectors(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield all member ids and vectors in bounded chunks, regardless of bundle size."""
    for batch in batches:
        ids = batch["members"].flatten()
        factors = batch["factors"].flatten().to_numpy()
        bundle_indices = pc.list_parent_indices(batch["members"]).to_numpy()
        vectors = to_matrix(batch["vector"])
        for start in range(0, len(ids), _MEMBERS_PER_BATCH):
            chunk = slice(start, start + _MEMBERS_PER_BATCH)
            yield ids[chunk], factors[chunk, None] * vectors[bundle_indices[chunk]]


def explode_bundles(bundles_df: DataFrame) -> DataFrame:
    """Explode bundles into one (id, vector) row per member."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"id": ids, "vector": to_list_array(vectors)})
            for ids, vectors in iter_member_vectors(batches)
        )

    return bundles_df.mapInArrow(explode_batches, VECTOR_SCHEMA)
