"""Store a corpus as a flat array of token ids, with Elias-Fano encoded document boundaries.

A directory holds shards in ascending doc_id order:

    NAME.ids    the shard's concatenated token ids, little-endian, 2 bytes each if they fit and 4 otherwise
    NAME.idx    a header, the document boundaries in NAME.ids, and the doc_ids as offsets from the first doc_id;
                both lists are Elias-Fano encoded to avoid storing 64 bits per document
    manifest/   Parquet with one row per shard: its name, document and token counts, doc_id range and token offset

The manifest is written last, and only the shards that it lists are read.
"""

from __future__ import annotations

import struct
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, lit

from shelfrank.llm.kernels.buffers import lengths_to_offsets, chunk_ranges, to_binary
from shelfrank.llm.kernels.elias_fano import EliasFano
from shelfrank.llm.kernels.encoding import TOKEN_ID_DTYPE
from shelfrank.llm.tables import apply_session_defaults
from shelfrank.llm.task_files import new_folder, open_file, published
from shelfrank.llm.tokenizing import EncodedBatch, TokenizerConfig
from shelfrank.operators.partitioning import estimate_task_count
from shelfrank.sources.files import qualify_path
from shelfrank.sources.store import Scratch

_MAGIC = b"SRTOKEF1"
_HEADER_FORMAT = "<8sBq"
_MANIFEST_SCHEMA = (
    "name string, documents long, tokens long, first_id long, last_id long"
)
_DOCUMENTS_PER_SHARD = 500_000
_DOCUMENTS_PER_BATCH = 8_192
_TOKEN_IDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class ShardIndex:
    """Index of document positions in a shard. Documents with a null doc_id come first and only have boundaries."""

    id_bytes: int
    first_id: int
    boundaries: EliasFano
    id_distances: EliasFano

    @classmethod
    def of(
        cls, id_bytes: int, doc_ids: pa.ChunkedArray, lengths: np.ndarray
    ) -> ShardIndex:
        non_null_ids = doc_ids.drop_null().to_numpy()
        first_id = int(non_null_ids[0]) if len(non_null_ids) else 0
        id_offsets = (non_null_ids - first_id).view(np.uint64)
        return cls(
            id_bytes,
            first_id,
            EliasFano.encode(lengths_to_offsets(lengths)),
            EliasFano.encode(id_offsets),
        )

    @classmethod
    def read(cls, path: str) -> ShardIndex:
        with open_file(path) as stream:
            magic, id_bytes, first_id = struct.unpack(
                _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
            )
            if magic != _MAGIC:
                raise ValueError(f"{path} is no index of token ids")
            return cls(
                id_bytes, first_id, EliasFano.read(stream), EliasFano.read(stream)
            )

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER_FORMAT, _MAGIC, self.id_bytes, self.first_id)
        return header + self.boundaries.to_bytes() + self.id_distances.to_bytes()

    def numbers(self, doc_id_range: tuple[int, int] | None) -> range:
        """Return the shard-local indices of the documents in an inclusive doc_id range, or all indices if None."""
        if doc_id_range is None:
            return range(len(self.boundaries) - 1)
        min_offset, max_offset = (doc_id - self.first_id for doc_id in doc_id_range)
        start = bisect_left(self.id_distances, min_offset)
        end = bisect_right(self.id_distances, max_offset)
        return range(self._unnamed + start, self._unnamed + end)

    def doc_ids(self, indices: np.ndarray) -> pa.Array:
        offsets = self.id_distances.select(
            indices[indices >= self._unnamed] - self._unnamed
        ).view(np.int64)
        return pa.concat_arrays(
            [
                pa.nulls(len(indices) - len(offsets), pa.int64()),
                pa.array(offsets + self.first_id),
            ]
        )

    @property
    def _unnamed(self) -> int:
        return len(self.boundaries) - 1 - len(self.id_distances)


def write_token_files(
    documents: DataFrame,
    tokenizer_config: TokenizerConfig,
    output_dir: str,
    tokens_per_shard: int = 1 << 28,
) -> None:
    """Tokenize `documents` (doc_id, text) into a new directory, closing each shard soon after `tokens_per_shard`.

    Null or empty text is encoded as just the end-of-document token. Every row is written: null doc_ids sort first,
    and rows with the same doc_id are ordered by text. Text length is unlimited. Other columns are ignored. Empty
    input produces no shards.
    """
    spark = documents.sparkSession
    output_dir = new_folder(spark, output_dir)
    id_dtype = np.dtype("<u2" if tokenizer_config.id_limit() <= 1 << 16 else "<u4")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = tokenizer_config.encode(batches)
        partition_id = TaskContext.get().partitionId()
        for shard_number, first_batch in enumerate(encoded_batches):
            name = f"part-{partition_id:08d}-{shard_number:05d}"
            yield _write_shard(
                output_dir,
                name,
                chain([first_batch], encoded_batches),
                id_dtype,
                tokens_per_shard,
            )

    texts = apply_session_defaults(documents).select(col("doc_id").cast("long"), "text")
    # Partitioning on a text prefix spreads rows that share a doc_id without using full texts as range bounds.
    partitioned = texts.repartitionByRange(
        estimate_task_count(texts), "doc_id", left("text", lit(32))
    )
    with Scratch(spark, frees_shuffles=True) as scratch:
        shards = scratch.keep(
            partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
                write_partition, _MANIFEST_SCHEMA
            )
        )
        token_offset = F.sum("tokens").over(Window.orderBy("name")) - col("tokens")
        shards.withColumn("start", token_offset).write.parquet(f"{output_dir}/manifest")


def read_token_files(
    spark: SparkSession, input_dir: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's doc_id, start (token offset in the corpus) and ids (little-endian 32-bit integers).

    If an inclusive `doc_id_range` is given, only the bytes of the documents in that range are read.
    """
    input_dir = qualify_path(spark, input_dir)
    shards = spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{input_dir}/manifest"
    )
    if doc_id_range:
        shards = shards.where(
            (col("last_id") >= doc_id_range[0]) & (col("first_id") <= doc_id_range[1])
        )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(
                f"{input_dir}/{shard['name']}", shard["start"], doc_id_range
            )

    partitioned = shards.select("name", "start").repartitionByRange(
        max(1, shards.count()), "name"
    )
    return partitioned.mapInArrow(read_partition, "doc_id long, start long, ids binary")


def _write_shard(
    output_dir: str,
    name: str,
    encoded_batches: Iterator[EncodedBatch],
    id_dtype: np.dtype,
    tokens_per_shard: int,
) -> pa.RecordBatch:
    """Write documents until the shard is full and return its manifest row."""
    doc_ids = []
    lengths = []
    num_documents = 0
    num_tokens = 0
    with published(f"{output_dir}/{name}.ids") as stream:
        for batch in encoded_batches:
            stream.write(batch.ids.astype(id_dtype))
            doc_ids.append(batch.doc_ids)
            lengths.append(np.diff(batch.offsets))
            num_documents, num_tokens = num_documents + len(
                batch.doc_ids
            ), num_tokens + len(batch.ids)
            if num_tokens >= tokens_per_shard or num_documents >= _DOCUMENTS_PER_SHARD:
                break
    doc_ids = pa.chunked_array(doc_ids)
    with published(f"{output_dir}/{name}.idx") as stream:
        stream.write(
            ShardIndex.of(
                id_dtype.itemsize, doc_ids, np.concatenate(lengths)
            ).to_bytes()
        )
    id_range = {
        "first_id": pa.repeat(pc.min(doc_ids), 1),
        "last_id": pa.repeat(pc.max(doc_ids), 1),
    }
    return pa.record_batch(
        {
            "name": [name],
            "documents": [num_documents],
            "tokens": [num_tokens],
            **id_range,
        }
    )


def _read_shard(
    path_prefix: str, token_offset: int, doc_id_range: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    index = ShardIndex.read(f"{path_prefix}.idx")
    selected = index.numbers(doc_id_range)
    id_bytes = index.id_bytes
    with open_file(f"{path_prefix}.ids") as stream:
        for batch_start in selected[::_DOCUMENTS_PER_BATCH]:
            doc_indices = np.arange(
                batch_start, min(batch_start + _DOCUMENTS_PER_BATCH, selected.stop) + 1
            )
            boundaries = index.boundaries.select(doc_indices).astype(np.int64)
            for begin, end in chunk_ranges(boundaries, _TOKEN_IDS_PER_BATCH):
                offsets = boundaries[begin : end + 1] - boundaries[begin]
                content = stream.read_at(
                    offsets[-1] * id_bytes, boundaries[begin] * id_bytes
                )
                ids = to_binary(
                    np.frombuffer(content, f"<u{id_bytes}", offsets[-1]).astype(
                        TOKEN_ID_DTYPE
                    ),
                    offsets,
                )
                starts = token_offset + boundaries[begin:end]
                yield pa.record_batch(
                    {
                        "doc_id": index.doc_ids(doc_indices[begin:end]),
                        "start": starts,
                        "ids": ids,
                    }
                )
