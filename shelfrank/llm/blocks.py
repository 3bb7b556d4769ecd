"""Compressed block storage for a corpus, and global counts of the keys in its blocks.

One Spark row per word or byte would be too expensive, so operators at that granularity process one block of a few
megabytes at a time and shuffle arrays of keys. Blocks follow input order, so hot values cannot skew them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, monotonically_increasing_id
from pyspark.sql.types import StructType

from shelfrank.llm.kernels.buffers import (
    distinct_pairs,
    rebatch_by_bytes,
    from_binary,
    mix64,
    offsets_to_parent_indices,
    run_offsets,
    to_binary,
)
from shelfrank.llm.tables import apply_session_defaults
from shelfrank.session import PlanThreshold
from shelfrank.sources.store import Scratch

MAX_BLOCK_BYTES = PlanThreshold("spark.shelfrank.block.maxBytes", 2 << 20)
MAX_RANGE_KEYS = PlanThreshold("spark.shelfrank.range.maxKeys", 1_000_000)
MAX_RANGE_SENDERS = PlanThreshold("spark.shelfrank.range.maxSenders", 32_768)

_SHUFFLE_SCHEMA = (
    "cell long, block long, first long, keys binary, counts binary, labels binary"
)
_GLOBAL_COUNTS_SCHEMA = "block long, indexes binary, totals binary, labels binary"


class KeyCounts(NamedTuple):
    """A block's sorted distinct 64-bit keys, their counts, and an optional 32-bit label per key."""

    keys: np.ndarray
    counts: np.ndarray
    labels: np.ndarray | None = None


def sanitize_column_names(rows: DataFrame) -> DataFrame:
    """Replace column names that Spark cannot pass to Python, such as `a.b`, with placeholders."""
    names = (
        name if name.isidentifier() else f"column {index}"
        for index, name in enumerate(rows.columns)
    )
    return apply_session_defaults(rows).toDF(*names)


def serialize_rows(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows.combine_chunks())
    return sink.getvalue().to_pybytes()


def deserialize_rows(payload: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


class BlockStore:
    """Rows with a `text` column, materialized once as compressed blocks.

    A row's ID is its block ID plus its index within the block. IDs are unique, even for duplicate
    rows, and stable across task retries. `share` scales down the maximum block size.
    """

    def __init__(self, rows: DataFrame, scratch: Scratch, share: float = 1.0):
        max_bytes = math.ceil(MAX_BLOCK_BYTES.of(rows.sparkSession) * share)

        def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in rebatch_by_bytes(batches, "text", max_bytes):
                block_id = table.column(0)[0].as_py()
                data = table.remove_column(0)
                yield pa.record_batch(
                    {
                        "block": [block_id],
                        "size": [table["text"].nbytes],
                        "rows": [serialize_rows(data)],
                    }
                )

        self._scratch = scratch
        indexed_df = sanitize_column_names(rows).select(
            monotonically_increasing_id(), "*"
        )
        self.table = scratch.keep(
            indexed_df.mapInArrow(build_blocks, "block long, size long, rows binary")
        )

    def map_with(
        self,
        side_input_df: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup with `side_input_df` on `block` and apply `func` to each block's ID, rows and side input."""

        def process_block(blocks: pa.Table, side_input: pa.Table) -> pa.Table:
            return func(
                blocks["block"][0].as_py(),
                deserialize_rows(blocks["rows"][0]),
                side_input,
            )

        return (
            self.table.groupBy("block")
            .cogroup(side_input_df.groupBy("block"))
            .applyInArrow(process_block, schema)
        )

    def census(
        self, count_keys: Callable[[int, pa.Table], KeyCounts], keys_per_byte: float
    ) -> DataFrame:
        """Compute global counts for each block's repeated keys. Decode the result with `decode_global_counts`.

        Keys are range-partitioned according to corpus size, and each range is aggregated in one call. A block emits
        each distinct key once. With very many blocks, intermediate levels pre-aggregate groups of blocks and act
        as senders to the next level. This bounds the fan-in of each call, even for a key present in every
        block, and keeps dozens of keys in each shuffle row regardless of the number of ranges.

        The final level sees only a key's range and 32 of its bits, so about one key in 4,000 collides with
        another. A total may therefore be an overestimate, but it is consistent across blocks.
        """
        spark, levels = self.table.sparkSession, []
        num_groups, total_bytes = (
            total or 1 for total in self.table.agg(count("*"), F.sum("size")).first()
        )
        while not levels or num_groups > 1:
            num_groups = math.ceil(num_groups / max(MAX_RANGE_SENDERS.of(spark), 2))
            levels.append(
                _AggregationLevel(
                    num_groups,
                    math.ceil(
                        total_bytes
                        * keys_per_byte
                        / num_groups
                        / MAX_RANGE_KEYS.of(spark)
                    ),
                )
            )

        def emit_block_counts(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block_ids = batch["block"].to_numpy()
                for block_id, group, rows in zip(
                    block_ids.tolist(), mix64(block_ids).tolist(), batch["rows"]
                ):
                    yield levels[0].address(
                        block_id, group, count_keys(block_id, deserialize_rows(rows))
                    )

        return _answers(
            self.table.mapInArrow(emit_block_counts, _SHUFFLE_SCHEMA),
            levels,
            self._scratch,
        )


def decode_global_counts(
    encoded_counts: pa.Table, key_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the global count of each key in a block and, for repeated keys, a label shared by all blocks."""
    indexes, repeated_totals, repeated_labels = (
        from_binary(encoded_counts[name], np.uint32)[0]
        for name in ("indexes", "totals", "labels")
    )
    totals = np.ones(key_count, np.uint32)
    labels = np.zeros(key_count, np.uint32)
    totals[indexes] = repeated_totals
    if len(repeated_labels):
        labels[indexes] = repeated_labels
    return totals, labels


class _AggregationLevel(NamedTuple):
    """One level of the tree aggregation, with a cell per sender group and key range. The last level has one group."""

    groups: int
    ranges: int

    @property
    def key_type(self) -> type:
        return np.uint32 if self.groups == 1 else np.uint64

    def address(
        self, sender_id: int, group: int, key_counts: KeyCounts
    ) -> pa.RecordBatch:
        """Partition a sender's key counts into one shuffle row per destination cell."""
        key_ranges = (
            (key_counts.keys >> np.uint64(32)) * np.uint64(self.ranges) >> np.uint64(32)
        ).view(np.int64)
        offsets = run_offsets(key_ranges)
        starts = offsets[:-1]
        return pa.record_batch(
            {
                "cell": key_ranges[starts] * self.groups + group % self.groups,
                "block": np.full(len(starts), sender_id),
                "first": starts,
                "keys": _to_binary_column(key_counts.keys, offsets, self.key_type),
                "counts": _to_binary_column(key_counts.counts, offsets),
                "labels": _to_binary_column(key_counts.labels, offsets),
            }
        )


class _AggregationCell:
    """The shuffle rows of one cell. `tally` holds the summed count and first label of each key."""

    def __init__(self, sent: pa.Table, level: _AggregationLevel):
        self._sent = sent = sent.sort_by("block")
        keys, self._offsets = from_binary(sent["keys"], level.key_type)
        counts, labels = (
            from_binary(sent[name], np.uint32)[0] for name in ("counts", "labels")
        )
        sorted_keys, order = _stable_sort_with_indices(keys)
        runs = run_offsets(sorted_keys)
        totals = np.minimum(
            np.add.reduceat(counts[order], runs[:-1], dtype=np.int64),
            np.iinfo(np.uint32).max,
        )
        self.tally = KeyCounts(
            sorted_keys[runs[:-1]],
            totals,
            labels[order[runs[:-1]]] if len(labels) else None,
        )
        self._run_of = np.empty(len(keys), np.int64)
        self._run_of[order] = offsets_to_parent_indices(runs)

    def notes(self, totals: np.ndarray, labels: np.ndarray | None) -> pa.Table:
        """Encode each sender's repeated keys, given the global totals and labels for the keys in `self.tally`."""
        sent = self._sent
        offsets = self._offsets
        repeated = np.flatnonzero((totals > 1)[self._run_of])
        senders = offsets_to_parent_indices(offsets)[repeated]
        run_indices = self._run_of[repeated]
        sender_offsets = run_offsets(senders)
        return pa.table(
            {
                "block": sent["block"].to_numpy()[senders[sender_offsets[:-1]]],
                "indexes": _to_binary_column(
                    repeated + (sent["first"].to_numpy() - offsets[:-1])[senders],
                    sender_offsets,
                ),
                "totals": _to_binary_column(totals[run_indices], sender_offsets),
                "labels": _to_binary_column(
                    None if self.tally.labels is None else labels[run_indices],
                    sender_offsets,
                ),
            }
        )


def _answers(
    sent: DataFrame, levels: Sequence[_AggregationLevel], scratch: Scratch
) -> DataFrame:
    """Recursively aggregate the first level's shuffle rows and return the global counts for each sender."""
    level, *remaining_levels = levels

    def aggregate_final(rows: pa.Table) -> pa.Table:
        cell = _AggregationCell(rows, level)
        return cell.notes(cell.tally.counts, cell.tally.labels)

    def aggregate_partial(rows: pa.Table) -> pa.Table:
        cell_id = rows["cell"][0].as_py()
        return pa.table(
            remaining_levels[0].address(
                cell_id, cell_id % level.groups, _AggregationCell(rows, level).tally
            )
        )

    def propagate_totals(rows: pa.Table, encoded_counts: pa.Table) -> pa.Table:
        cell = _AggregationCell(rows, level)
        return cell.notes(*decode_global_counts(encoded_counts, len(cell.tally.keys)))

    if not remaining_levels:
        return sent.groupBy("cell").applyInArrow(aggregate_final, _GLOBAL_COUNTS_SCHEMA)
    cells = scratch.keep(sent).groupBy("cell")
    global_counts_df = scratch.keep(
        _answers(
            cells.applyInArrow(aggregate_partial, _SHUFFLE_SCHEMA),
            remaining_levels,
            scratch,
        )
    )
    return cells.cogroup(global_counts_df.groupBy("block")).applyInArrow(
        propagate_totals, _GLOBAL_COUNTS_SCHEMA
    )


def _stable_sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices. 32-bit keys are packed with their index for sorting."""
    if keys.dtype == np.uint32:
        return distinct_pairs(keys, np.arange(len(keys)))
    order = np.argsort(keys, kind="stable")
    return keys[order], order


def _to_binary_column(
    values: np.ndarray | None, offsets: np.ndarray, dtype: type = np.uint32
) -> pa.Array:
    if values is None:
        return pa.nulls(len(offsets) - 1, pa.binary())
    return to_binary(values.astype(dtype), offsets)
