"""Multiply a large sparse matrix M by a tall-and-skinny matrix Q stored as a distributed table of vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from shelfrank.kernels.arrays import (
    random_vectors,
    sparse_dense_matmul,
    to_list_array,
    unpack_floats,
)
from shelfrank.operators.bundles import (
    BUNDLE_SCHEMA,
    VECTOR_SCHEMA,
    to_singleton_bundles,
)
from shelfrank.operators.partitioning import (
    skew_aware_join,
    add_running_totals,
    compute_shard_count,
)
from shelfrank.operators.reduction import sum_batches
from shelfrank.operators.shards import Shards, ShardSums, build_contribution
from shelfrank.session import MAX_SHARD_ENTRIES, MAX_SHUFFLED_SHARDS
from shelfrank.sources.store import Scratch

_MIN_SHARD_SIZE = 20_000
# Wide rows exceed _WIDE_PIECE entries per shard. Split them if their mean fragment size and share of entries are high.
_WIDE_PIECE = 8
_LEAST_MEAN_PIECE = 24
_LEAST_WIDE_SHARE = 1 / 3
# Shards aggregate four kinds of vectors. Keys are encoded as id * len(_KINDS) + kind.
_KINDS = _COLUMN, _LONG_ROW, _GRAM_DIAGONAL, _BEARING = range(4)

# Small matrices applied in sequence. Multiplying them together first would lose precision in the smallest components.
Transforms = Sequence[np.ndarray]


class GramProduct(NamedTuple):
    """The product M'(M Q) with one vector per column of M, its Gram matrix, and the Gram matrix of the image M Q.

    `bearing` is a sum of the vectors with positive, id-derived weights, used to resolve sign ambiguity.
    """

    sums: ShardSums
    gram: np.ndarray
    image_gram: np.ndarray
    bearing: np.ndarray


class ShardedMatrix:
    """A sparse matrix of (row, column, value) entries, sharded by row, for products with vectors of size `width`.

    Shards exchange one vector per shared column, so with more than a few shards, rows with common columns are
    co-located. A row too long for one shard, such as that of a very frequent word, is split across all shards, and
    its partial results are summed in a separate step. Shorter rows are also split when shuffling one vector per
    fragment is much cheaper than shuffling one per column.

    Single-entry columns in the same row, which covers most terms in a corpus, have parallel vectors. With more than
    a few shards they are bundled into one column holding their combined L2 norm, which leaves M M' unchanged.

    Column vectors only need to span a good subspace, so they are shuffled in single precision; everything derived
    from them uses full precision. If the input has few rows, M is its transpose. The column vectors are then few
    and are final results, so they use double precision.
    """

    def __init__(self, entries: DataFrame, width: int, scratch: Scratch):
        spark, self._width = entries.sparkSession, width
        num_entries, num_rows, num_columns = entries.agg(
            F.count("*"), *map(approx_count_distinct, ("row", "column"))
        ).first()
        max_row_length = MAX_SHARD_ENTRIES.of(spark) // 4
        num_shards = compute_shard_count(
            num_entries, _MIN_SHARD_SIZE, MAX_SHARD_ENTRIES.of(spark)
        )
        self.transposed = num_rows <= min(num_columns, max_row_length)
        self._precision = np.float64 if self.transposed else np.float32
        if self.transposed:
            entries = entries.select("column", "row", "value").toDF(
                "row", "column", "value"
            )

        if (
            num_shards > MAX_SHUFFLED_SHARDS.of(spark)
            or min(num_rows, num_columns) > max_row_length
        ):
            row_shards = scratch.keep(
                _assign_row_shards(
                    entries, num_shards, max_row_length, self.transposed, scratch
                )
            )
            entries = skew_aware_join(entries, row_shards, ["row"], spread_by="column")
            self._has_long_rows = not row_shards.where(isnotnull("length")).isEmpty()
        else:
            entries = entries.withColumns(
                {
                    "home": pmod(F.hash("row"), num_shards),
                    "length": lit(None).cast("long"),
                }
            )
            self._has_long_rows = False
        shard = (
            when(isnull("length"), col("home"))
            .otherwise(pmod(F.hash("column"), num_shards))
            .alias("shard")
        )
        entries = entries.select(shard, "row", "column", "value", "length")
        self._shards = Shards(
            entries, num_shards, _column_keys, scratch, annotate=_add_private_flag
        )

    def random_product(self, seed: int) -> GramProduct:
        """Compute the Gram product with a random matrix in place of M Q."""
        return self._product(partial(_random_step, width=self._width, seed=seed), None)

    def basis(self, gram_product: GramProduct) -> ShardSums:
        """Prepare a product's vectors for the next multiplication by M."""
        column_sums = _filter_by_kind(gram_product.sums, _COLUMN)
        if not self._has_long_rows:
            return column_sums
        long_row_sums = self._shards.step(
            partial(_long_row_step, width=self._width), column_sums, self._width
        )
        return column_sums.union(long_row_sums)

    def product(self, basis: ShardSums, transforms: Transforms) -> GramProduct:
        """Compute the Gram product, where Q is `basis` multiplied by `transforms`."""
        return self._product(partial(_power_step, transforms=transforms), basis)

    def image(self, basis: ShardSums, transforms: Transforms) -> DataFrame:
        """Return (id, vector) for each row of M Q, where Q is `basis` multiplied by `transforms`."""
        unsplit_rows = self._shards.apply(
            partial(_project_unsplit_rows, transforms=transforms), basis, VECTOR_SCHEMA
        )
        return (
            unsplit_rows.unionByName(_unpack_vectors(basis, _LONG_ROW, transforms))
            if self._has_long_rows
            else unsplit_rows
        )

    def bundles(self, sums: ShardSums, transforms: Transforms) -> DataFrame:
        """Return bundles for all columns of M from a basis or a product's sums, with `transforms` applied."""
        shard_fn = partial(_build_private_bundles, transforms=transforms)
        private_bundles = self._shards.apply_to_private(
            shard_fn, _filter_by_kind(sums, _COLUMN), BUNDLE_SCHEMA
        )
        return private_bundles.unionByName(
            to_singleton_bundles(
                _unpack_vectors(
                    sums._replace(own=sums.own.limit(0)), _COLUMN, transforms
                )
            )
        )

    def release(self, gram_product: GramProduct) -> None:
        """Release a product's scratch storage. The product must not be read afterwards."""
        self._shards.release(gram_product.sums)

    def _product(
        self, shard_fn: Callable[..., pa.Table], basis: ShardSums | None
    ) -> GramProduct:
        width = self._width
        sums = self._shards.step(
            partial(shard_fn, precision=self._precision), basis, width
        )
        summary = sum_batches(
            sums.table(), partial(_summarize_sums, width=width), (2 * width + 1, width)
        )
        return GramProduct(sums, summary[:width], summary[width:-1], summary[-1])


def _assign_row_shards(
    entries: DataFrame,
    count: int,
    max_row_length: int,
    has_few_columns: bool,
    scratch: Scratch,
) -> DataFrame:
    """Assign each row a `home` shard. `length` is non-null only for rows to be split across shards instead.

    Rows are sorted by the MinHash signature of their columns, so rows with many columns in common tend to be
    adjacent (Chierichetti et al., 2009). They are then range-partitioned into shards balanced by entry count.
    """
    min_hashes = (F.min(xxhash64("column", lit(seed))) for seed in range(2))
    row_stats = entries.groupBy("row").agg(
        F.count("*").alias("length"), struct(*min_hashes, "row").alias("order")
    )
    row_stats = scratch.keep(row_stats)
    split_threshold = (
        max_row_length
        if has_few_columns
        else _max_unsplit_row_length(row_stats, count, max_row_length)
    )
    row_stats = row_stats.withColumn("is_long", col("length") > split_threshold)
    home_shard = (
        ((col("length_so_far") - 1) / col("length_total") * count)
        .cast("int")
        .alias("home")
    )
    running_totals = add_running_totals(
        row_stats, "is_long", "order", ["length"], scratch
    )
    return running_totals.select(
        "row", home_shard, when(col("is_long"), col("length")).alias("length")
    )


def _max_unsplit_row_length(
    row_stats: DataFrame, count: int, max_row_length: int
) -> int:
    """Return the maximum `length` of a row kept in one shard. Splitting rows co-locates a rare column's entries."""
    wide_threshold = _WIDE_PIECE * count
    length = col("length")
    if wide_threshold >= max_row_length or count <= MAX_SHUFFLED_SHARDS.of(
        row_stats.sparkSession
    ):
        return max_row_length
    wide_length_sum = F.sum(when(length > wide_threshold, length).otherwise(0))
    num_entries, num_wide_rows, num_wide_entries = row_stats.agg(
        F.sum(length), count_if(length > wide_threshold), wide_length_sum
    ).first()
    should_split = num_wide_entries >= max(
        _LEAST_MEAN_PIECE * num_wide_rows * count, _LEAST_WIDE_SHARE * num_entries
    )
    return wide_threshold if should_split else max_row_length


def _encode_keys(ids: np.ndarray, kind: int) -> np.ndarray:
    return ids * len(_KINDS) + kind


def _column_keys(entries: pa.Table) -> np.ndarray:
    return _encode_keys(entries["column"].unique().to_numpy(), _COLUMN)


def _add_private_flag(entries: pa.Table, private_keys: pa.Array) -> pa.Table:
    return entries.append_column(
        "is_private",
        pc.is_in(_encode_keys(entries["column"].to_numpy(), _COLUMN), private_keys),
    )


def _filter_by_kind(sums: ShardSums, kind: int) -> ShardSums:
    return sums.where(col("key") % len(_KINDS) == kind)


def _apply_transforms(packed: pa.Array, transforms: Transforms) -> np.ndarray:
    return reduce(np.matmul, transforms, unpack_floats(packed, len(transforms[0])))


def _unpack_vectors(sums: ShardSums, kind: int, transforms: Transforms) -> DataFrame:
    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _apply_transforms(batch["vector"], transforms)
            yield pa.record_batch(
                {
                    "id": batch["key"].to_numpy() // len(_KINDS),
                    "vector": to_list_array(vectors),
                }
            )

    return (
        _filter_by_kind(sums, kind).table().mapInArrow(transform_batches, VECTOR_SCHEMA)
    )


def _wrapped_diagonal_indices(width: int) -> np.ndarray:
    """Return row and column indices for half of the wrapped diagonals, enough to reconstruct a symmetric matrix."""
    offsets, rows = np.indices((width // 2 + 1, width))
    return np.array([rows, (rows + offsets) % width])


def _orientation_weights(ids: np.ndarray) -> np.ndarray:
    return 2 + np.sin(ids)


def _summarize_sums(sums: pa.RecordBatch, width: int) -> np.ndarray:
    (ids, kinds), vectors = np.divmod(
        sums["key"].to_numpy(), len(_KINDS)
    ), unpack_floats(sums["vector"], width)
    column_vectors = vectors[kinds == _COLUMN]
    image_gram = np.zeros((width, width))
    row_idx, col_idx = _wrapped_diagonal_indices(width)[:, ids[kinds == _GRAM_DIAGONAL]]
    image_gram[row_idx, col_idx] = image_gram[col_idx, row_idx] = vectors[
        kinds == _GRAM_DIAGONAL
    ]
    orientation = _orientation_weights(
        ids[kinds == _COLUMN]
    ) @ column_vectors + vectors[kinds == _BEARING].sum(axis=0)
    return np.vstack([column_vectors.T @ column_vectors, image_gram, orientation])


class _SparseBlock:
    """One shard's entries as a sparse matrix with one column per bundle, identified by its first member's id."""

    def __init__(self, entries: pa.Table):
        self._entries = entries = entries.sort_by(
            [("row", "ascending"), ("column", "ascending")]
        )
        self.ids, row_starts, row_idx = np.unique(
            entries["row"].to_numpy(), return_index=True, return_inverse=True
        )
        local_lengths = np.bincount(row_idx)
        global_lengths = entries["length"].fill_null(0).to_numpy()[row_starts]
        self.is_long = global_lengths > 0
        self._shares = local_lengths / np.maximum(local_lengths, global_lengths)

        self._members, col_idx, col_counts = np.unique(
            entries["column"].to_numpy(), return_inverse=True, return_counts=True
        )
        values = entries["value"].to_numpy().astype(float)
        singleton_idx = np.flatnonzero(
            entries["is_private"].to_numpy()
            & (col_counts[col_idx] == 1)
            & (values != 0)
        )
        _, bundle_starts, bundle_idx = np.unique(
            row_idx[singleton_idx], return_index=True, return_inverse=True
        )
        norms = np.hypot.reduceat(np.abs(values[singleton_idx]), bundle_starts)
        representatives = np.arange(len(col_counts))
        self._factors = np.ones(len(col_counts))
        representatives[col_idx[singleton_idx]] = col_idx[singleton_idx[bundle_starts]][
            bundle_idx
        ]
        self._factors[col_idx[singleton_idx]] = (
            values[singleton_idx] / norms[bundle_idx]
        )
        values[singleton_idx[bundle_starts]] = norms

        is_representative = representatives == np.arange(len(col_counts))
        self._column_ids = self._members[is_representative]
        self._bundle_of = (np.cumsum(is_representative) - 1)[representatives]
        entry_mask = is_representative[col_idx]
        self._rows, self._columns, self._values = (
            row_idx[entry_mask],
            self._bundle_of[col_idx[entry_mask]],
            values[entry_mask],
        )

    def bundles(self, ids: np.ndarray) -> pa.Table:
        """Return (members, factors) for the given bundle ids."""
        order = np.argsort(self._bundle_of, kind="stable")
        offsets = np.cumulative_sum(
            np.bincount(self._bundle_of), dtype=np.int32, include_initial=True
        )
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values[order])
            for values in (self._members, self._factors)
        ]
        return pa.table(list_arrays, ["members", "factors"]).take(
            np.searchsorted(self._column_ids, ids)
        )

    def times(self, dense: np.ndarray) -> np.ndarray:
        return sparse_dense_matmul(
            self._rows, self._columns, self._values, dense, len(self.ids)
        )

    def image(self, basis: pa.Table, transforms: Transforms) -> np.ndarray:
        """Return this shard's rows of M Q, using the fully aggregated vectors for split rows."""
        vectors = _apply_transforms(basis["vector"], transforms)
        is_column = basis["key"].to_numpy() % len(_KINDS) == _COLUMN
        image = self.times(vectors[is_column])
        image[self.is_long] = vectors[~is_column]
        return image

    def product(self, image: np.ndarray, precision: type) -> pa.Table:
        """Return this shard's contributions to M' @ image, the image's Gram matrix and the orientation vector."""
        column_vectors = sparse_dense_matmul(
            self._columns, self._rows, self._values, image, len(self._column_ids)
        )
        gram_diagonals = ((image.T * self._shares) @ image)[
            tuple(_wrapped_diagonal_indices(image.shape[1]))
        ]
        bundle_weights = np.bincount(
            self._bundle_of, self._factors * _orientation_weights(self._members)
        )
        orientation = (
            bundle_weights - _orientation_weights(self._column_ids)
        ) @ column_vectors
        return pa.concat_tables(
            [
                build_contribution(
                    self._entries,
                    _encode_keys(self._column_ids, _COLUMN),
                    column_vectors.astype(precision, copy=False),
                ),
                build_contribution(
                    self._entries,
                    _encode_keys(np.arange(len(gram_diagonals)), _GRAM_DIAGONAL),
                    gram_diagonals,
                    reply=False,
                ),
                build_contribution(
                    self._entries,
                    _encode_keys(np.arange(1), _BEARING),
                    orientation[None],
                    reply=False,
                ),
            ]
        )


def _random_step(
    entries: pa.Table, _: None, width: int, seed: int, precision: type
) -> pa.Table:
    block = _SparseBlock(entries)
    return block.product(
        random_vectors(block.ids, width, seed).astype(float), precision
    )


def _power_step(
    entries: pa.Table, basis: pa.Table, transforms: Transforms, precision: type
) -> pa.Table:
    block = _SparseBlock(entries)
    return block.product(block.image(basis, transforms), precision)


def _long_row_step(entries: pa.Table, columns: pa.Table, width: int) -> pa.Table:
    block = _SparseBlock(entries)
    partial_sums = block.times(unpack_floats(columns["vector"], width))[block.is_long]
    return build_contribution(
        entries, _encode_keys(block.ids[block.is_long], _LONG_ROW), partial_sums
    )


def _project_unsplit_rows(
    entries: pa.Table, basis: pa.Table, transforms: Transforms
) -> pa.Table:
    block = _SparseBlock(entries)
    return pa.table(
        {"id": block.ids, "vector": to_list_array(block.image(basis, transforms))}
    ).filter(~block.is_long)


def _build_private_bundles(
    entries: pa.Table, columns: pa.Table, transforms: Transforms
) -> pa.Table:
    ids = columns["key"].to_numpy() // len(_KINDS)
    vectors = _apply_transforms(columns["vector"], transforms)
    members, factors = _SparseBlock(entries).bundles(ids).columns
    return pa.table(
        {
            "id": ids,
            "vector": to_list_array(vectors),
            "members": members,
            "factors": factors,
        }
    )
