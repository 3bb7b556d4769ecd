"""Tree aggregation of fixed-size NumPy arrays across partitions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.kernels.arrays import pack_matrix, unpack_matrix

_FAN_IN = 16


def sum_batches(
    df: DataFrame,
    aggregate_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `aggregate_fn` to each Arrow batch of a DataFrame and sum the fixed-size results.

    Partial sums are merged by tree reduction, with a maximum fan-in of 16.
    """
    num_elements = math.prod(shape)

    def merge_partial_sums(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        return (
            unpack_matrix(batch["total"], num_elements, np.float64)
            .sum(axis=0)
            .reshape(shape)
        )

    def compute_partial_sums(
        input_df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
    ) -> DataFrame:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(
                (batch_fn(batch) for batch in batches if batch.num_rows),
                np.zeros(shape),
            )
            yield pa.record_batch(
                {"total": pack_matrix(total.reshape(1, num_elements))}
            )

        return input_df.mapInArrow(sum_partition, "total binary")

    num_partitions = df.rdd.getNumPartitions()
    partial_sums_df = compute_partial_sums(df, aggregate_fn)
    while num_partitions > _FAN_IN:
        num_partitions = math.ceil(num_partitions / _FAN_IN)
        partial_sums_df = compute_partial_sums(
            partial_sums_df.repartition(num_partitions), merge_partial_sums
        )
    return merge_partial_sums(partial_sums_df.toArrow())
