"""An inverted index from trigrams to documents.

The index is partitioned by document: each row is a shard holding roughly a megabyte of compressed documents and
their postings. Posting lists are bounded by the shard size, even for common trigrams. Because documents are
co-located with their postings, neither building nor searching needs a shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    coalesce,
    col,
    lit,
    sequence,
)
from pyspark.sql.types import StructType

from shelfrank.llm.blocks import MAX_BLOCK_BYTES, serialize_rows, sanitize_column_names
from shelfrank.llm.kernels.buffers import (
    byte_view,
    distinct_pairs,
    rebatch_by_bytes,
    offsets_to_parent_indices,
    run_offsets,
    to_list_array,
)
from shelfrank.llm.tables import apply_session_defaults
from shelfrank.llm.trigram_query import MATCH_ALL, Query

_SHARD_SCHEMA = "size int, rows binary, postings map<int, array<int>>"


@dataclass(frozen=True)
class TrigramIndex:
    """The index shards and the schema of the indexed documents.

    A shard's `postings` map each trigram to the shard-local indices of the documents whose UTF-8 text contains
    that trigram after ASCII lowercasing.
    """

    shards: DataFrame
    schema: StructType

    @classmethod
    def build(cls, documents: DataFrame, path: str) -> TrigramIndex:
        """Index the `text` column of every row and write to a new directory. Null text has no trigrams."""
        shard_bytes = MAX_BLOCK_BYTES.of(documents.sparkSession) // 2

        def index_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(_build_shard, rebatch_by_bytes(batches, "text", shard_bytes))

        shards = sanitize_column_names(documents).mapInArrow(
            index_partition, _SHARD_SCHEMA
        )
        shards.withMetadata("rows", {"schema": documents.schema.json()}).write.parquet(
            str(path)
        )
        return cls.open(documents.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TrigramIndex:
        """Load an existing index, for example to run new rules against it."""
        shards = apply_session_defaults(spark.read.parquet(str(path)))
        return cls(
            shards,
            StructType.fromJson(json.loads(shards.schema["rows"].metadata["schema"])),
        )


def candidates(query: Query | bytes) -> Column:
    """Return the shard-local indices of the documents that satisfy the query, per row of `TrigramIndex.shards`."""
    if query == MATCH_ALL:
        return sequence(lit(0), col("size") - 1)
    if isinstance(query, Query):
        return reduce(
            array_intersect if query.needs_all else array_union,
            map(candidates, query.terms),
        )
    return coalesce(col("postings")[int.from_bytes(query)], array())


def _build_shard(documents: pa.Table) -> pa.RecordBatch:
    data, offsets = byte_view(pc.ascii_lower(documents["text"]))
    data = data.astype(np.uint32)
    parent_indices = offsets_to_parent_indices(offsets)
    in_same_doc = parent_indices[:-2] == parent_indices[2:]
    trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    trigrams, doc_indices = distinct_pairs(
        trigrams[in_same_doc], parent_indices[2:][in_same_doc]
    )
    bounds = run_offsets(trigrams)
    keys = pa.array(trigrams[bounds[:-1]], pa.int32())
    items = to_list_array(doc_indices.astype(np.int32), bounds)
    postings = pa.MapArray.from_arrays([0, len(keys)], keys, items)
    size = pa.array([len(documents)], pa.int32())
    return pa.record_batch(
        {"size": size, "rows": [serialize_rows(documents)], "postings": postings}
    )
