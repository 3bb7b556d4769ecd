"""Distributed word lookup against a table of any size, without shuffling one row per word occurrence.

Consecutive rows are stored as bucketed shards and are not shuffled again. Each shard requests each distinct word
once, so only requests and responses are shuffled, and even the most frequent word costs one request per shard.
Both are batched using `parcels`, and responses identify words by integer index.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.kernels.arrays import ArrowColumn, to_contiguous_array
from shelfrank.operators import parcels
from shelfrank.operators.partitioning import estimate_task_count
from shelfrank.session import MAX_GROUP_ROWS
from shelfrank.sources.store import Scratch

_BUCKETS_PER_TASK = 2
_RESPONSE_SCHEMA = pa.schema({"wanted_by": pa.int64(), "parcel": pa.binary()})


class LookupMatches(NamedTuple):
    """A shard's matched words in order, each with its row index, position among the shard's words and lookup row."""

    owners: np.ndarray
    places: np.ndarray
    values: pa.Table
    row_count: int

    def per_row(self, column: ArrowColumn | np.ndarray) -> pa.Array:
        """Group a column with one value per match into one list per input row."""
        offsets = np.searchsorted(self.owners, np.arange(self.row_count + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, to_contiguous_array(column))


def lookup_by_shard(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    keep_cols: Sequence[str],
    compute: Callable[[pa.Table, LookupMatches], Sequence[pa.Array]],
    added_schema: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Look up each shard's words and return `keep_cols` followed by the columns produced by `compute`.

    `added_schema` is the DDL schema of the computed columns. `key` is an array of strings in `df` and a string
    in `lookup_df`, where it must be unique per combination of `within`, a list of string columns present in both.
    """
    spark, keep_cols, keys = df.sparkSession, list(keep_cols), [*within, key]
    schema = StructType(
        [df.schema[name] for name in keep_cols]
        + StructType.fromDDL(added_schema).fields
    ).toNullable()
    num_buckets = _BUCKETS_PER_TASK * estimate_task_count(df)
    shard_expr = f"monotonically_increasing_id() div {MAX_GROUP_ROWS.of(spark)}"
    df = Scratch(spark).keep_bucketed(
        df.withColumn("shard", expr(shard_expr)), "shard", num_buckets
    )
    num_partitions = max(
        num_buckets, _BUCKETS_PER_TASK * estimate_task_count(lookup_df)
    )
    value_cols = [name for name in lookup_df.columns if name not in keys]
    empty_response = to_arrow_schema(
        lookup_df.select(lit(0).alias("place"), *value_cols).schema.toNullable()
    ).empty_table()

    def encode_words(shard: pa.Table) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Dictionary-encode the shard's words into row indices, dictionary indices and the sorted dictionary."""
        row_indices = pc.list_parent_indices(to_contiguous_array(shard[key])).to_numpy()
        encoded = to_contiguous_array(
            _concat_key_parts(_explode_key_columns(shard, row_indices, keys))
        ).dictionary_encode()
        order = pc.sort_indices(encoded.dictionary)
        return (
            row_indices,
            pa.array(np.argsort(order.to_numpy())).take(encoded.indices),
            encoded.dictionary.take(order),
        )

    def build_requests(shard: pa.Table) -> pa.Table:
        words = encode_words(shard)[2]
        requests = pa.table(
            {"word": words, "place": np.arange(len(words), dtype=np.int32)}
        )
        request_parcels = parcels.pack_by_text_key(requests, "word", num_partitions)
        return request_parcels.append_column(
            "wanted_by", pa.repeat(shard["shard"][0], len(request_parcels))
        )

    def pack_lookup_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in parcels.coalesce_batches(batches):
            lookup = chunk.select(value_cols).append_column(
                "word", _concat_key_parts(chunk.select(keys).columns)
            )
            yield from parcels.pack_by_text_key(
                lookup.filter(lookup["word"].is_valid()), "word", num_partitions
            ).to_batches()

    def build_responses(
        request_parcels: pa.Table, lookup_parcels: pa.Table
    ) -> pa.Table:
        if not len(request_parcels) or not len(lookup_parcels):
            return _RESPONSE_SCHEMA.empty_table()
        requests = parcels.unpack_parcels(request_parcels["parcel"])
        lookup = pa.concat_tables(parcels.unpack_parcels(lookup_parcels["parcel"]))
        shard_ids = np.repeat(
            request_parcels["wanted_by"].to_numpy(), list(map(len, requests))
        )
        all_requests = pa.concat_tables(requests)
        match_indices = to_contiguous_array(
            pc.index_in(all_requests["word"], to_contiguous_array(lookup["word"]))
        )
        is_matched = match_indices.is_valid().to_numpy(zero_copy_only=False)
        responses = (
            lookup.select(value_cols)
            .take(match_indices.drop_null())
            .add_column(0, "place", all_requests["place"].filter(is_matched))
        )
        return parcels.pack_by_address(responses, shard_ids[is_matched]).rename_columns(
            _RESPONSE_SCHEMA.names
        )

    def process_shard(shard: pa.Table, response_parcels: pa.Table) -> pa.Table:
        row_indices, word_indices, _ = encode_words(shard)
        responses = pa.concat_tables(
            parcels.unpack_parcels(response_parcels["parcel"]) or [empty_response]
        )
        match_indices = pc.index_in(
            word_indices,
            to_contiguous_array(responses["place"]).cast(word_indices.type),
        )
        positions = np.flatnonzero(
            match_indices.is_valid().to_numpy(zero_copy_only=False)
        )
        values = responses.select(value_cols).take(match_indices.drop_null())
        values = values.append_column(
            key, to_contiguous_array(shard[key]).flatten().take(positions)
        )
        matches = LookupMatches(row_indices[positions], positions, values, len(shard))
        return pa.table(
            [*shard.select(keep_cols).columns, *compute(shard, matches)], schema.names
        )

    requests_df = (
        df.select("shard", *keys)
        .groupBy("shard")
        .applyInArrow(build_requests, f"{parcels.PARCEL_SCHEMA}, wanted_by long")
    )
    packed_lookup_df = lookup_df.mapInArrow(pack_lookup_rows, parcels.PARCEL_SCHEMA)
    cogrouped = parcels.group_by_address(requests_df, num_partitions).cogroup(
        parcels.group_by_address(packed_lookup_df, num_partitions)
    )
    responses_df = cogrouped.applyInArrow(
        build_responses, "wanted_by long, parcel binary"
    ).repartition(num_buckets, "wanted_by")
    # Both sides of the cogroup derive from `df`, so alias its columns to avoid ambiguous references.
    aliased_df = df.select(*(col(name).alias(name) for name in df.columns))
    return (
        aliased_df.groupBy("shard")
        .cogroup(responses_df.groupBy("wanted_by"))
        .applyInArrow(process_shard, schema)
    )


def _explode_key_columns(
    table: pa.Table, row_indices: np.ndarray, keys: Sequence[str]
) -> list[ArrowColumn]:
    """Explode the key columns to one value per word. The last key column holds the word lists."""
    return [
        *(table[name].take(row_indices) for name in keys[:-1]),
        to_contiguous_array(table[keys[-1]]).flatten(),
    ]


def _concat_key_parts(parts: Sequence[ArrowColumn]) -> ArrowColumn:
    return pc.binary_join_element_wise(*parts, "\0")
