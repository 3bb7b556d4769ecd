"""Training corpus table schemas, and helpers for joining operator results back onto input DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat_ws,
    lit,
    pmod,
    struct,
    xxhash64,
)

from shelfrank.operators.partitioning import fits_broadcast
from shelfrank.session import PlanThreshold, apply_runtime_defaults
from shelfrank.sources.store import Scratch

MAX_SCREEN_WORDS = PlanThreshold("spark.shelfrank.screen.maxWords", 1 << 19)

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}

# Rows contain full texts, so Arrow batches are kept much smaller than Spark's default.
_RUNTIME_DEFAULTS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}
# Each key sets four bits in one 64-bit word. The false positive rate is about 1/200 at 4 keys per word and 1/6 at 16.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4
_MOST_KEYS_PER_WORD = 16


def open_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`. The table may be a single file or a directory of files."""
    return apply_session_defaults(
        spark.read.schema(SCHEMAS[name]).parquet(
            f"{str(data_dir).rstrip('/')}/{name}.parquet"
        )
    )


def apply_session_defaults(rows: DataFrame) -> DataFrame:
    """Apply defaults for any session configs the user has not set, and return the DataFrame unchanged."""
    apply_runtime_defaults(rows.sparkSession, _RUNTIME_DEFAULTS)
    return rows


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def document_key(*extra_columns: Column | str) -> Column:
    """Return a compact, non-null join key built from doc_id and a hash of the text and `extra_columns`."""
    return concat_ws(":", "doc_id", xxhash64(text_or_empty(), *extra_columns))


def columns_excluding(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns except the given lowercase `names`, quoted so that any column name is safe."""
    return [
        col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in names
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_findings(
    rows: DataFrame,
    key: Column,
    findings: DataFrame,
    columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `findings` onto `rows`, and add or replace the columns derived from them.

    `findings` must be unique on its `key` column. The `columns` callback receives the matching row as a
    struct, or null if there is no match.
    """
    key_col = unique_column_name(rows, "row_key")
    finding_col = unique_column_name(rows, "finding")
    value_cols = [name for name in findings.columns if name != "key"]
    findings = findings.select(
        col("key").alias(key_col), struct(*value_cols).alias(finding_col)
    )
    joined = rows.withColumn(key_col, key).join(findings, key_col, "left")
    return joined.withColumns(dict(columns(col(finding_col)))).drop(
        key_col, finding_col
    )


def join_sparse_findings(
    rows: DataFrame,
    key: Column,
    findings: DataFrame,
    columns: Callable[[Column], Mapping[str, Column]],
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Equivalent to `with_findings`, optimised for materialised findings where many rows have no match.

    If the findings are too large to broadcast, rows are prefiltered with a blocked Bloom filter of at most
    MAX_SCREEN_WORDS words (Putze, Sanders and Singler, 2007). The rows are then scanned twice, but only those that pass
    the filter are shuffled. Falls back to a plain join if there are so many findings that most rows would pass.

    prepare: adds expensive columns. It is applied to each row once, after the Bloom filter and before any shuffle.
    """
    if fits_broadcast(findings):
        return with_findings(prepare(rows), key, findings, columns)
    num_findings = findings.count()
    max_words = MAX_SCREEN_WORDS.of(rows.sparkSession)
    if num_findings > max_words * _MOST_KEYS_PER_WORD:
        return with_findings(prepare(rows), key, findings, columns)

    word_col = unique_column_name(rows, "word")
    bits_col = unique_column_name(rows, "bits")
    size = min(num_findings // _KEYS_PER_WORD + 1, max_words)
    build_word, build_bits = _bloom_filter_position(xxhash64("key"), size)
    bloom_filter = findings.groupBy(build_word.alias(word_col)).agg(
        bit_or(build_bits).alias(bits_col)
    )
    bloom_filter = Scratch(rows.sparkSession).keep(bloom_filter)

    digest_col = unique_column_name(rows, "digest")
    probe_word, probe_bits = _bloom_filter_position(col(digest_col), size)
    probed = rows.withColumn(digest_col, xxhash64(key)).join(
        broadcast(bloom_filter), probe_word == col(word_col), "left"
    )
    might_match = coalesce(bits_col, lit(0)).bitwiseAND(probe_bits) == probe_bits
    candidates, unmatched = (
        prepare(probed.where(condition).drop(digest_col, word_col, bits_col))
        for condition in (might_match, ~might_match)
    )
    null_finding = lit(None).cast(findings.drop("key").schema)
    return with_findings(candidates, key, findings, columns).union(
        unmatched.withColumns(dict(columns(null_finding)))
    )


def _bloom_filter_position(digest: Column, size: int) -> tuple[Column, Column]:
    """Return the word index and bit mask for a key's hash in a Bloom filter of `size` words."""
    one = lit(1).cast("long")
    bit_positions = (
        pmod(F.hash(digest, lit(seed)), 64) for seed in range(_BITS_PER_KEY)
    )
    masks = (call_function("shiftleft", one, position) for position in bit_positions)
    return pmod(digest, lit(size)), reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
