"""Exact substring deduplication using merged Burrows-Wheeler transforms (BWT).

A single merge over the whole corpus would need one shuffle per byte of the match length. The corpus is therefore
partitioned first, so that identical windows land in a merge small enough for one task:

1. Each window selects a content-defined anchor. A window with a unique anchor cannot be a duplicate. The rest are
   coalesced into passages and routed by their anchor's `home`, a partition key that identifies the text segment
   where the anchor was first seen.
2. Windows with a very frequent anchor would skew one partition. They are repartitioned using the whole window as
   the anchor and much smaller segments. Identical passages are deduplicated and sent once, with their count.
3. The passages of a few partitions are split into shards. Each shard is transformed independently, the transforms
   are merged, and the suffix intervals with a common prefix of a full window are the duplicates.

Hashes are used only for routing. Duplicates are determined by the merge, which compares the actual bytes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
)

from shelfrank.kernels.arrays import to_contiguous_array
from shelfrank.llm.blocks import (
    MAX_BLOCK_BYTES,
    BlockStore,
    KeyCounts,
    decode_global_counts,
)
from shelfrank.llm.kernels import burrows_wheeler
from shelfrank.llm.kernels.anchors import find_anchors
from shelfrank.llm.kernels.buffers import (
    byte_view,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    chunk_ranges,
    run_offsets,
    to_list_array,
    find_true_runs,
)
from shelfrank.operators.partitioning import skew_aware_join
from shelfrank.session import PlanThreshold
from shelfrank.sources.store import Scratch

MAX_ANCHOR_COPIES = PlanThreshold("spark.shelfrank.anchor.maxCopies", 64)

# Sized so that the arrays of one merge fit in the CPU cache.
_MERGE_BATCH_BYTES = 160_000
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_PASSAGE_SCHEMA = (
    "block long, place long, start long, home long, is_crowded boolean, text binary"
)


@dataclass(frozen=True)
class _RoutingConfig:
    window: int
    anchor_bytes: int
    home_bytes: int
    most_copies: float = math.inf


def remove_repeated_substrings(documents: DataFrame, window: int = 400) -> DataFrame:
    """Remove repeated substrings from `documents` (doc_id, text), returning doc_id, n_bytes, `removed` and `kept`.

    A byte of the UTF-8 encoded text is removed if it is part of a `window`-byte substring that also occurs at another
    position, in the same text or a different one. All occurrences are removed. `removed` lists the maximal removed
    ranges (end exclusive) and `kept` holds the remaining bytes, so a multi-byte character may be split.

    Null text is treated as empty. Each row is a separate document, even if its doc_id is null or duplicated, so
    duplicate rows match each other. Texts may have any length. Other columns are ignored, and empty input returns
    an empty result.
    """
    if not 0 < window <= 1 << 20:
        raise ValueError("the window must have between one byte and one megabyte")
    spark = documents.sparkSession
    scratch = Scratch(spark, frees_shuffles=True)
    blocks = BlockStore(
        documents.select(col("doc_id").cast("long"), col("text").cast("binary")),
        scratch,
    )

    anchor_routing = _RoutingConfig(
        window,
        math.ceil(0.8 * window),
        home_bytes=16_384,
        most_copies=MAX_ANCHOR_COPIES.of(spark),
    )
    routed = scratch.keep(_route_passages(blocks, anchor_routing))
    skewed_blocks = BlockStore(routed.where("is_crowded"), scratch, share=0.25)
    rerouted = scratch.keep(
        _route_passages(skewed_blocks, _RoutingConfig(window, window, home_bytes=256))
    )
    passages = (
        routed.where("NOT is_crowded")
        .union(rerouted)
        .withColumn("digest", unhex(sha2("text", 256)))
    )

    distinct_passages = scratch.keep(
        passages.groupBy("home", "digest", "text").agg(count("*").alias("copies"))
    )
    total_bytes = distinct_passages.agg(F.sum(length("text"))).first()[0] or 0
    bucket = pmod("home", lit(1 + total_bytes // MAX_BLOCK_BYTES.of(spark))).alias(
        "bucket"
    )
    repeats = scratch.keep(
        _merge_buckets(distinct_passages.select("*", bucket), window)
    )

    occurrences = passages.select("home", "digest", "block", "place", "start")
    matches = skew_aware_join(
        occurrences, repeats, ["home", "digest"], "place", "inner"
    )
    bounds = (
        (col("start") + col("span")[bound]).alias(bound) for bound in ("start", "end")
    )
    # Each task sends one row per block, and a block has at most one span per byte.
    by_block = matches.withColumn("span", explode("spans")).groupBy("block")
    spans = by_block.agg(collect_list(struct("place", *bounds)).alias("spans"))
    return blocks.map_with(
        spans,
        _remove_spans,
        f"doc_id long, n_bytes long, removed {_SPANS_TYPE}, kept binary",
    )


def _route_passages(blocks: BlockStore, routing: _RoutingConfig) -> DataFrame:
    anchors_per_byte = 2 / (routing.window - routing.anchor_bytes + 2)
    counts = blocks.census(partial(_count_anchors, routing), anchors_per_byte)
    return blocks.map_with(counts, partial(_extract_passages, routing), _PASSAGE_SCHEMA)


def _count_anchors(routing: _RoutingConfig, block: int, rows: pa.Table) -> KeyCounts:
    anchors = find_anchors(
        *byte_view(rows["text"]), routing.window, routing.anchor_bytes
    )
    hashes, first_indices, counts = np.unique(
        anchors.hashes, return_index=True, return_counts=True
    )
    segment_ids = (anchors.starts[first_indices] // routing.home_bytes).astype(
        np.uint64
    )
    return KeyCounts(
        hashes, counts, mix64(mix64(np.array([block])) + segment_ids).astype(np.uint32)
    )


def _extract_passages(
    routing: _RoutingConfig, block: int, rows: pa.Table, counts: pa.Table
) -> pa.Table:
    """Return runs of windows with repeated anchors and the same partition key, with their document and offset."""
    data, offsets = byte_view(rows["text"])
    anchors = find_anchors(data, offsets, routing.window, routing.anchor_bytes)
    hashes, inverse = np.unique(anchors.hashes, return_inverse=True)
    totals, partition_keys = (
        values[inverse] for values in decode_global_counts(counts, len(hashes))
    )
    repeated = np.flatnonzero(totals > 1)
    starts, partition_keys, is_skewed = (
        anchors.starts[repeated],
        partition_keys[repeated],
        totals[repeated] > routing.most_copies,
    )
    window_offsets = lengths_to_offsets(anchors.counts[repeated])
    row_indices = np.searchsorted(offsets, starts, "right") - 1

    is_run_start = run_start_mask(
        row_indices, partition_keys, is_skewed, starts - window_offsets[:-1]
    )
    offset_in_run = starts - np.maximum.accumulate(starts * is_run_start)
    runs = run_offsets(np.cumsum(is_run_start), offset_in_run // routing.home_bytes)
    first_indices = runs[:-1]
    lengths = np.diff(window_offsets[runs]) + routing.window - 1
    starts, row_indices = starts[first_indices], row_indices[first_indices]

    if "place" in rows.column_names:
        block_ids, row_ids, base_offsets = (
            rows[name].to_numpy()[row_indices] for name in ("block", "place", "start")
        )
    else:
        block_ids = np.full(len(row_indices), block)
        row_ids = block + row_indices
        base_offsets = 0
    contents = [
        data[start:end].tobytes() for start, end in zip(starts, starts + lengths)
    ]
    return pa.table(
        {
            "block": block_ids,
            "place": row_ids,
            "start": starts - offsets[row_indices] + base_offsets,
            "home": partition_keys[first_indices].astype(np.int64),
            "is_crowded": is_skewed[first_indices],
            "text": pa.array(contents, pa.binary()),
        }
    )


def _merge_buckets(passages: DataFrame, window: int) -> DataFrame:
    """Return the repeated spans of each passage. The `home` partitions are independent and merged in small batches."""

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("home")
        partition_offsets = run_offsets(bucket["home"].to_numpy())
        spans = [
            _find_repeated_spans(
                bucket[partition_offsets[start] : partition_offsets[end]], window
            )
            for start, end in chunk_ranges(
                byte_view(bucket["text"])[1][partition_offsets], _MERGE_BATCH_BYTES
            )
        ]
        return bucket.select(["home", "digest"]).append_column(
            "spans", pa.chunked_array(spans)
        )

    return passages.groupBy("bucket").applyInArrow(
        merge_bucket, f"home long, digest binary, spans {_SPANS_TYPE}"
    )


def _find_repeated_spans(passages: pa.Table, window: int) -> pa.Array:
    data, offsets = byte_view(passages["text"], b"\0")
    symbols = data.astype(np.uint16) + 1
    passage_indices = offsets_to_parent_indices(offsets)
    symbols[offsets[1:] - 1] = burrows_wheeler.END_SYMBOL
    # Passages in one partition are similar. Spreading them across shards defers long matches to the merge step.
    transforms = burrows_wheeler.transform_shards(
        symbols, passage_indices % burrows_wheeler.MAX_SHARDS
    )
    merged = burrows_wheeler.merge(transforms, window)

    positions = transforms.positions[merged.rows]
    interval_ids = np.cumsum(merged.common_prefixes < window) - 1
    occurrences = np.bincount(
        interval_ids, passages["copies"].to_numpy()[passage_indices[positions]]
    )
    is_repeated = np.empty(len(symbols), bool)
    is_repeated[positions] = (occurrences > 1)[interval_ids]
    is_repeated &= np.arange(len(symbols)) + window < offsets[1:][passage_indices]

    starts, ends = find_true_runs(is_repeated)
    base_offsets = offsets[passage_indices[starts]]
    return _to_span_lists(
        starts - base_offsets,
        ends + window - 1 - base_offsets,
        np.searchsorted(starts, offsets),
    )


def _remove_spans(block: int, rows: pa.Table, notes: pa.Table) -> pa.Table:
    """Merge the overlapping spans in `notes` and remove them from the block's documents."""
    data, offsets = byte_view(rows["text"])
    spans = pa.table(to_contiguous_array(notes["spans"]).flatten()).sort_by(
        [("place", "ascending"), ("start", "ascending")]
    )
    row_indices = spans["place"].to_numpy() - block
    starts = offsets[row_indices] + spans["start"].to_numpy()
    max_ends = np.maximum.accumulate(offsets[row_indices] + spans["end"].to_numpy())
    runs = run_offsets(row_indices, np.cumsum(starts > np.roll(max_ends, 1)))
    row_indices, starts, ends = (
        row_indices[runs[:-1]],
        starts[runs[:-1]],
        max_ends[runs[1:] - 1],
    )

    span_offsets = np.searchsorted(row_indices, np.arange(len(rows) + 1))
    cleaned_texts = [
        b"".join(
            data[start:end]
            for start, end in zip(
                [text_start, *ends[lo:hi]], [*starts[lo:hi], text_end]
            )
        )
        for text_start, text_end, lo, hi in zip(
            offsets, offsets[1:], span_offsets, span_offsets[1:]
        )
    ]
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": _to_span_lists(
                starts - offsets[row_indices], ends - offsets[row_indices], span_offsets
            ),
            "kept": pa.array(cleaned_texts, pa.binary()),
        }
    )


def _to_span_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    return to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), offsets
    )
