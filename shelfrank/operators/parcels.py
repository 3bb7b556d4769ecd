"""Batch narrow rows with the same destination task into one compressed row (a parcel) for shuffling.

For a row of one word and one number, Spark's per-row overhead exceeds the payload size and doubles the time taken.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col

from shelfrank.kernels.arrays import ArrowColumn, group_indices_by_key

PARCEL_SCHEMA = "address long, parcel binary"

_COALESCE_TARGET_BYTES = 16 << 20


def pack_by_address(table: pa.Table, addresses: np.ndarray) -> pa.Table:
    """Serialize the table into one `PARCEL_SCHEMA` row per distinct destination address."""
    table, index_groups = table.combine_chunks(), list(group_indices_by_key(addresses))
    payloads = pa.array(
        [_serialize_rows(table.take(indices)) for indices in index_groups], pa.binary()
    )
    return pa.table(
        {
            "address": pa.array(
                [addresses[indices[0]] for indices in index_groups], pa.int64()
            ),
            "parcel": payloads,
        }
    )


def pack_by_text_key(table: pa.Table, key_col: str, count: int) -> pa.Table:
    """Hash-partition rows on a non-null string column into parcels with addresses 0 to `count - 1`."""
    hashes = pd.util.hash_array(table[key_col].to_numpy(), categorize=False)
    return pack_by_address(table, (hashes % np.uint64(count)).astype(np.int64))


def group_by_address(parcels_df: DataFrame, count: int) -> GroupedData:
    """Group parcels by address, with one partition for each address from 0 to `count - 1`."""
    cast_df = parcels_df.withColumn("address", col("address").cast("int"))
    return cast_df.repartitionById(count, "address").groupBy("address")


def unpack_parcels(payloads: ArrowColumn) -> list[pa.Table]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return [
        pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()
        for payload in payloads
    ]


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Coalesce batches into tables of bounded size that are large enough to fill parcels for many addresses."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= _COALESCE_TARGET_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _serialize_rows(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()
