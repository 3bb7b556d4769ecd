"""Cross-document line deduplication using only native Spark expressions.

Only line hashes are shuffled. They are range-partitioned and sorted by document and position within each hash,
so a single pass finds each line's first occurrence in the corpus and in every document. The result for a document
is a compressed bitmap of the lines to keep, which can be stored and applied to the text later.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_repeat,
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    bool_or,
    broadcast,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    flatten,
    floor,
    get,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from shelfrank.functions.binding import let
from shelfrank.llm.tables import text_or_empty, with_findings
from shelfrank.operators.partitioning import estimate_task_count
from shelfrank.session import PlanThreshold
from shelfrank.sources.store import Scratch

MAX_LINES_PER_SALT_BUCKET = PlanThreshold("spark.shelfrank.lane.maxLines", 1_000)

_SAMPLES_PER_SALT_BUCKET = 20
_MAX_SALTED_HASHES = 100_000
_WORD_BITS = 64
_HASH_COLUMNS = ["hash", "second_hash"]
_LOCATION_COLUMNS = ["doc_id", "content", "position"]


@dataclass(frozen=True)
class LineDedupRule:
    """Drop lines whose key has at least `min_chars` code points and occurs in at least `min_documents` documents.

    The dedup key is the line with ASCII whitespace trimmed and A-Z lowercased; other letters are unchanged.
    With `keep_first`, each key's first occurrence by doc_id and position is kept, so
    `LineDedupRule(1, keep_first=True)` keeps every line exactly once.
    """

    min_documents: int = 10
    min_chars: int = 1
    keep_first: bool = False


def build_keep_bitmaps(
    documents: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Return doc_id, `content` (a hash of the text) and the `keep` bitmap for each document with dropped lines.

    Bit i is set if line i is kept. Bitmaps are run-length encoded as a list of (fill, bits): `fill` 64-bit words of
    all ones, followed by the literal word `bits`. All bits after the last entry are implicitly set.
    """
    spark = documents.sparkSession
    with Scratch(spark, frees_shuffles=True) as scratch:
        dropped_lines = _find_lines_to_drop(
            scratch.keep(_hash_lines(documents, rule)), rule, scratch
        )
        return Scratch(spark).keep(_encode_bitmaps(dropped_lines))


def drop_repeated_lines(
    documents: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Deduplicate lines in `documents` (doc_id, text) by running `build_keep_bitmaps` and then `apply_bitmaps`.

    Text of any length is split on line feeds, and null or empty text counts as one empty line. Rows with the same
    doc_id and text count as one document, but each produces an output row; rows that match on only one of the two
    are distinct documents. Null doc_ids sort first. Other columns pass through, and empty input yields empty output.
    """
    return apply_bitmaps(documents, build_keep_bitmaps(documents, rule))


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add or replace `n_lines`, `n_dropped` and `kept_text` on every row.

    A document whose text has changed since the bitmaps were built keeps all its lines.
    """
    text = text_or_empty()
    lines = split(text, "\n")

    def build_output_columns(match: Column) -> dict[str, Column]:
        dropped_count = aggregate(
            match["keep"]["bits"],
            lit(0),
            lambda acc, bits: acc + _WORD_BITS - bit_count(bits),
        )
        return {
            "n_lines": size(lines).cast("long"),
            "n_dropped": coalesce(dropped_count, lit(0)).cast("long"),
            "kept_text": when(match.isNull(), text).otherwise(
                array_join(_filter_lines_by_bitmap(lines, match["keep"]), "\n")
            ),
        }

    keyed_bitmaps = bitmaps.select(struct("doc_id", "content").alias("key"), "keep")
    return with_findings(
        documents,
        struct("doc_id", xxhash64(text).alias("content")),
        keyed_bitmaps,
        build_output_columns,
    )


def _hash_lines(documents: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return the location and 128-bit dedup key hash of every line that meets the minimum length."""
    text = text_or_empty()
    line = btrim("line", lit(string.whitespace))
    texts = documents.select(
        "doc_id", xxhash64(text).alias("content"), text.alias("text")
    )
    lines = texts.select(
        "doc_id",
        "content",
        posexplode_outer(split("text", "\n")).alias("position", "line"),
    )
    is_long_enough = length(substring(line, 1, rule.min_chars)) >= rule.min_chars
    keys = lines.where(is_long_enough).select(
        *_LOCATION_COLUMNS, _ascii_case_insensitive_key(line).alias("key")
    )
    return keys.select(
        *_LOCATION_COLUMNS, xxhash64("key"), xxhash64(lit(1), "key")
    ).toDF(*_LOCATION_COLUMNS, *_HASH_COLUMNS)


def _ascii_case_insensitive_key(line: Column) -> Column:
    """Build a key that is equal for two lines if and only if they match ignoring ASCII case.

    `lower` also changes non-ASCII letters, and `translate` is several times slower. Non-ASCII characters are
    therefore moved to a separate field, with line feeds as placeholders, since a line can never contain one.
    """

    def build_key(ascii_chars: Column, non_ascii_chars: Column) -> Column:
        return struct(
            lower(ascii_chars).alias("folded"), non_ascii_chars.alias("others")
        )

    non_ascii_key = build_key(
        regexp_replace(line, r"\P{ASCII}", "\n"),
        regexp_replace(line, r"\p{ASCII}+", ""),
    )
    return when(length(line) == octet_length(line), build_key(line, lit(""))).otherwise(
        non_ascii_key
    )


def _find_lines_to_drop(
    lines: DataFrame, rule: LineDedupRule, scratch: Scratch
) -> DataFrame:
    """Return the locations of the lines to drop.

    To limit skew, hot hashes are salted by document and their per-bucket document counts are then summed.
    """
    salt = coalesce(pmod(xxhash64("doc_id", "content"), "lanes"), lit(0))
    salted = lines.join(
        broadcast(_estimate_salt_buckets(lines, scratch)), _HASH_COLUMNS, "left"
    ).withColumn("lane", salt)

    bucket_window = Window.partitionBy(*_HASH_COLUMNS, "lane").orderBy(
        *_LOCATION_COLUMNS
    )
    document_key = struct("doc_id", "content")
    unbounded_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidates = (
        salted.repartitionByRange(estimate_task_count(lines), *_HASH_COLUMNS, "lane")
        .withColumn("previous", lag(document_key).over(bucket_window))
        .withColumn(
            "documents",
            count_if(~document_key.eqNullSafe(col("previous"))).over(unbounded_window),
        )
        .where(isnotnull("lanes") | (col("documents") >= rule.min_documents))
    )
    candidates = scratch.keep(
        candidates.select(
            *_HASH_COLUMNS,
            *_LOCATION_COLUMNS,
            "lanes",
            "documents",
            isnull("previous").alias("is_first"),
        )
    )

    salted_totals = (
        candidates.where(isnotnull("lanes") & col("is_first"))
        .groupBy(*_HASH_COLUMNS)
        .agg(
            F.sum("documents").alias("in_all_lanes"),
            F.min(struct(*_LOCATION_COLUMNS)).alias("first"),
        )
    )
    is_frequent = coalesce("in_all_lanes", "documents") >= rule.min_documents
    is_first = coalesce(col("first") == struct(*_LOCATION_COLUMNS), lit(True)) & col(
        "is_first"
    )
    frequent_lines = candidates.join(
        broadcast(salted_totals), _HASH_COLUMNS, "left"
    ).where(is_frequent)
    if not rule.keep_first:
        return frequent_lines.select(*_LOCATION_COLUMNS)
    # Duplicate input rows repeat the location of a first occurrence, so keep it if any copy is marked first.
    return (
        frequent_lines.groupBy(*_LOCATION_COLUMNS)
        .agg(bool_or(is_first).alias("stays"))
        .where("NOT stays")
        .select(*_LOCATION_COLUMNS)
    )


def _estimate_salt_buckets(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Estimate salt bucket counts for the most frequent hashes from a sample. Sampling does not affect dedup results."""
    sample_fraction = min(
        1.0, _SAMPLES_PER_SALT_BUCKET / MAX_LINES_PER_SALT_BUCKET.of(lines.sparkSession)
    )
    num_buckets = ceil(
        count("*")
        / (sample_fraction * MAX_LINES_PER_SALT_BUCKET.of(lines.sparkSession))
    ).alias("lanes")
    hot_hashes = (
        lines.sample(sample_fraction, seed=0)
        .groupBy(*_HASH_COLUMNS)
        .agg(num_buckets)
        .where("lanes > 1")
    )
    return scratch.keep(hot_hashes.orderBy(desc("lanes")).limit(_MAX_SALTED_HASHES))


def _encode_bitmaps(dropped_lines: DataFrame) -> DataFrame:
    def run_length_encode(words: Column) -> Column:
        def encode_entry(current: Column, index: Column) -> Column:
            fill = current["word"] - coalesce(get(words, index - 1)["word"] + 1, lit(0))
            return struct(fill.cast("int").alias("fill"), current["bits"].alias("bits"))

        return transform(words, encode_entry)

    bits = bitwise_not(bit_or(expr(f"shiftleft(1L, position % {_WORD_BITS})"))).alias(
        "bits"
    )
    words = dropped_lines.groupBy(
        "doc_id", "content", expr(f"position div {_WORD_BITS}").alias("word")
    ).agg(bits)
    sorted_words = sort_array(collect_list(struct("word", "bits")))
    return words.groupBy("doc_id", "content").agg(
        let(sorted_words, run_length_encode).alias("keep")
    )


def _filter_lines_by_bitmap(lines: Column, bitmap: Column) -> Column:
    all_ones = lit(-1).cast("long")

    def filter_lines(words: Column) -> Column:
        def is_bit_set(_: Column, position: Column) -> Column:
            word = coalesce(
                get(words, floor(position / _WORD_BITS).cast("int")), all_ones
            )
            return bit_get(word, position % _WORD_BITS) == 1

        return F.filter(lines, is_bit_set)

    decoded_runs = transform(
        bitmap,
        lambda entry: array_append(
            array_repeat(all_ones, entry["fill"]), entry["bits"]
        ),
    )
    return let(flatten(decoded_runs), filter_lines)
