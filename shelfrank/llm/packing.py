"""Pack tokenized documents into fixed-capacity training sequences.

Spark aggregates the corpus into a length histogram, from which a plan of packing patterns is computed. Each piece
is then assigned to a slot in the plan by its rank among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from shelfrank.llm.kernels.buffers import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    to_binary,
)
from shelfrank.llm.kernels.patterns import PackingPattern, plan_packing
from shelfrank.llm.tables import columns_excluding, apply_session_defaults
from shelfrank.llm.tokenizing import TokenizerConfig
from shelfrank.sources.store import Scratch

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "times",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(
    documents: DataFrame, tokenizer_config: TokenizerConfig, capacity: int
) -> DataFrame:
    """Tokenize `documents` (doc_id, text) and split them into pieces of at most `capacity` tokens.

    Returns doc_id, piece, start, length and ids (little-endian 32-bit token IDs). Only documents that exceed the
    capacity are split, and every piece except the first is full. Null or empty text yields one piece containing the
    EOS token. Each row is a separate document, even if its doc_id is null or duplicated. Other columns are ignored,
    and empty input yields empty output.
    """

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in tokenizer_config.encode(batches):
            doc_lengths = np.diff(offsets)
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = offsets_to_parent_indices(lengths_to_offsets(piece_counts))
            piece_indices = ranges(0, piece_counts)
            starts = np.maximum(
                doc_lengths[doc_indices]
                - (piece_counts[doc_indices] - piece_indices) * capacity,
                0,
            )
            piece_offsets = np.append(offsets[doc_indices] + starts, len(token_ids))
            columns = [
                doc_ids.take(doc_indices),
                piece_indices.astype(np.int32),
                starts,
                np.diff(piece_offsets),
                to_binary(token_ids, piece_offsets),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    texts = apply_session_defaults(documents).select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign rows with a `length` column to sequences, adding or replacing `sequence_id` and `offset`.

    Sequence IDs start at 0, and each sequence's pieces are contiguous from offset 0. Pieces of equal length are
    placed in input order. Raises ValueError if a length is null, below 1 or above the capacity. Empty input yields
    empty output.
    """
    payload = struct(*columns_excluding(pieces, "sequence_id", "offset")).alias(
        "content"
    )
    order_columns = (
        spark_partition_id().alias("task"),
        monotonically_increasing_id().alias("place"),
    )
    materialized = Scratch(pieces.sparkSession).keep(
        pieces.select(col("length").cast("long"), *order_columns, payload)
    )

    histogram = np.zeros(capacity + 1, np.int64)
    length_bin = when(col("length").between(1, capacity), col("length")).otherwise(0)
    for length, count in materialized.groupBy(length_bin).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_packing(histogram))
    )

    # The slot table is safe to broadcast: it has only a few rows per length, regardless of the number of pieces.
    rank, repeats = col("rank"), col("times")
    join_condition = (
        (col("length") == col("slot_length"))
        & (rank >= col("first_rank"))
        & (rank < col("end_rank"))
    )
    return (
        _rank_within_length(materialized)
        .join(broadcast(slots), join_condition)
        .select(
            "content.*",
            (col("first_sequence") + expr("(rank - first_rank) div times")).alias(
                "sequence_id"
            ),
            (
                col("first_offset")
                + (rank - col("first_rank")) % repeats * col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate pieces from `split_into_pieces` and `pack_pieces` into rows of sequence_id, doc_ids, lengths and ids.

    Null and duplicate doc_ids are preserved. Other columns are ignored, and empty input yields empty output.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return packed_pieces.groupBy("sequence_id").agg(
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["length"].alias("lengths"),
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based rank within each length, computed per input partition to avoid skew on frequent lengths."""
    cumulative_window = Window.partitionBy("length").orderBy("task")
    counts = pieces.groupBy("length", "task").count()
    rank_offsets = counts.select(
        "length",
        "task",
        (F.sum("count").over(cumulative_window) - col("count")).alias("shift"),
    )
    local_row_number = row_number().over(
        Window.partitionBy("length", "task").orderBy("place")
    )
    return pieces.join(rank_offsets, ["length", "task"]).withColumn(
        "rank", col("shift") + local_row_number - 1
    )


def _build_slot_table(plan: list[PackingPattern]) -> pa.Table:
    """Build one row per run of each pattern, with its rank range and the sequence ID and offset of its first piece."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for runs, num_sequences in plan:
        offset = 0
        for length, repeats in runs:
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + repeats * num_sequences,
                    repeats,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += repeats * num_sequences
            offset += repeats * length
        sequence_id += num_sequences
    return pa.table(
        dict(
            zip(
                _SLOT_COLUMNS,
                np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T,
            )
        )
    )
