"""Detect benchmark items in a corpus, including copies with changed numbers, names or units.

Items and documents are canonicalized into templates, whose token windows are joined on hash. Matches with the same
offset between item and document form an alignment. An alignment is valid if its slots map consistently: each name
or unit in the item maps to a single value in the document, and distinct names stay distinct. Two numbers may be equal
by chance, so equal numbers that map to different values are reported but do not invalidate the alignment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    expr,
    flatten,
    greatest,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    upper,
    xxhash64,
    zip_with,
)

from shelfrank.llm.kernels.buffers import (
    rebatch_by_bytes,
    lengths_to_offsets,
    to_list_array,
)
from shelfrank.llm.kernels.templates import (
    NAME,
    NUMBER,
    UNIT,
    WORD,
    Canonicaliser,
    Tokens,
)
from shelfrank.llm.tables import document_key, apply_session_defaults, with_findings
from shelfrank.operators.partitioning import skew_aware_join
from shelfrank.sources.store import Scratch

_BATCH_BYTES = 1 << 19
_BLOOM_FILTER_WORDS = (1 << 18, 1 << 22)
_BLOOM_FILTER_SHIFTS = (40, 46, 52)
_WINDOW_SCHEMA = "tokens long, position long, width long, hash long, slots array<struct<step: long, kind: long, value: long>>"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds that decide whether a document contains a benchmark item.

    window: window size in tokens. A shorter item forms a single window.
    shortest_template: items with fewer tokens only match verbatim.
    shortest_quote: items with fewer tokens are treated as common phrases and only match a document's entire text.
    least_words, word_share: minimum count and fraction of matched tokens that must be plain words if slots changed.
    share: fraction of an item's tokens that must match. The required count is at least `least_tokens` (or the
        item's length, if shorter) and at most `enough_tokens`.
    conflict_share: maximum fraction of an alignment's names, and of its units, that may map inconsistently.
    """

    window: int = 8
    shortest_template: int = 5
    shortest_quote: int = 3
    least_words: int = 3
    word_share: float = 0.25
    share: float = 0.4
    least_tokens: int = 13
    enough_tokens: int = 50
    conflict_share: float = 0.2

    def needed(self, token_count: Column) -> Column:
        """Return the number of matched tokens required for an item with `token_count` tokens."""
        required = greatest(ceil(token_count * self.share), lit(self.least_tokens))
        return least(token_count, required, lit(self.enough_tokens))


def find_benchmark_matches(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return one row per document (doc_id, text) and benchmark item (item_id, text) that it contains.

    Output columns are key (the document key), doc_id, item_id, matched_tokens, coverage (matched fraction of the item),
    changed_slots (0 for a verbatim copy, positive for a reparameterised item) and splits_numbers (whether equal
    numbers in the item map to different numbers in the document). Case and punctuation are ignored.
    """
    spark = documents_df.sparkSession
    scratch = Scratch(documents_df.sparkSession)
    canonicaliser = Canonicaliser(StopWordsRemover.loadDefaultStopWords("english"))

    def is_item_window(
        hashes: np.ndarray, token_counts: np.ndarray, width: int
    ) -> np.ndarray:
        return np.minimum(token_counts, config.window) == width

    # Names are detected by capitalization, so lowercase and uppercase copies need their own templates.
    case_variants = posexplode(
        array_distinct(array("text", lower("text"), upper("text")))
    )
    items_df = (
        benchmark_df.select("item_id", "text")
        .distinct()
        .select("*", case_variants.alias("casing", "cased"))
    )
    items_df = items_df.select(
        struct("item_id", xxhash64("text", "casing").alias("form")).alias("item"),
        "cased",
    )
    extract_windows = partial(
        _extract_windows, canonicaliser, min(config.shortest_template, config.window)
    )
    item_windows_df = scratch.keep(
        extract_windows(items_df, range(1, config.window + 1), is_item_window)
    )

    widths = [
        width for (width,) in item_windows_df.select("width").distinct().collect()
    ]
    bloom_filter = spark.sparkContext.broadcast(_build_bloom_filter(item_windows_df))

    def may_match(
        hashes: np.ndarray, token_counts: np.ndarray, width: int
    ) -> np.ndarray:
        is_candidate = _bloom_might_contain(bloom_filter.value, hashes)
        return (
            is_candidate
            if width >= min(config.shortest_quote, config.window)
            else is_candidate & (token_counts == width)
        )

    texts = apply_session_defaults(documents_df).select(
        struct(document_key().alias("key"), "doc_id").alias("document"), "text"
    )
    doc_windows_df = scratch.keep(extract_windows(texts, widths, may_match))
    doc_windows_df = doc_windows_df.select(
        "document",
        "hash",
        col("position").alias("found_at"),
        col("slots").alias("fillings"),
    )
    signatures_df = scratch.keep(_select_signature_windows(item_windows_df, config))
    candidates_df = (
        skew_aware_join(doc_windows_df, signatures_df, ["hash"], "document", "inner")
        .select("document", "item")
        .distinct()
    )
    candidate_windows_df = skew_aware_join(
        scratch.keep(candidates_df), item_windows_df, ["item"], "document", "inner"
    )
    return _aggregate_item_matches(
        candidate_windows_df.join(doc_windows_df, ["document", "hash"]), config
    )


def mark_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return all rows of `documents_df` with `contaminated`, `item_ids` and `reparameterised` added or replaced.

    Null or empty documents and items never match. The result depends only on a row's text, regardless of its length
    or of null or duplicate doc_ids. An item with a null ID marks documents as contaminated but is omitted from
    `item_ids`. An empty benchmark marks all documents as clean, and empty input gives empty output.
    """
    findings_df = (
        find_benchmark_matches(documents_df, benchmark_df, config)
        .groupBy("key")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("changed_slots").alias("changed_slots"),
        )
    )
    return with_findings(
        documents_df,
        document_key(),
        Scratch(documents_df.sparkSession).keep(findings_df),
        lambda finding: {
            "contaminated": finding.isNotNull(),
            "item_ids": coalesce(finding["item_ids"], array()),
            "reparameterised": coalesce(finding["changed_slots"] > 0, lit(False)),
        },
    )


def _extract_windows(
    canonicaliser: Canonicaliser,
    shortest_template: int,
    texts: DataFrame,
    widths: Iterable[int],
    is_wanted: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> DataFrame:
    """Extract the windows that pass `is_wanted`, with their slots. The columns of `texts` must be (key, text)."""
    key_field = texts.schema[0]

    def generate_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            tokens = canonicaliser.tokens(table["text"].cast(pa.binary()).to_pylist())
            token_counts = np.diff(tokens.offsets)
            for width in widths:
                starts, hashes = tokens.windows(
                    width, as_templates=width >= shortest_template
                )
                row_indices = np.repeat(
                    np.arange(len(token_counts)),
                    np.maximum(token_counts - width + 1, 0),
                )
                selected = np.flatnonzero(
                    is_wanted(hashes, token_counts[row_indices], width)
                )
                starts = starts[selected]
                row_indices = row_indices[selected]
                yield pa.record_batch(
                    {
                        key_field.name: table[key_field.name]
                        .take(row_indices)
                        .combine_chunks(),
                        "tokens": token_counts[row_indices],
                        "position": starts - tokens.offsets[row_indices],
                        "width": np.full(len(row_indices), width),
                        "hash": hashes[selected].view(np.int64),
                        "slots": _extract_slots(tokens, starts, width),
                    }
                )

    return texts.toDF(key_field.name, "text").mapInArrow(
        generate_windows,
        f"{key_field.name} {key_field.dataType.simpleString()}, {_WINDOW_SCHEMA}",
    )


def _extract_slots(tokens: Tokens, starts: np.ndarray, width: int) -> pa.Array:
    is_slot = tokens.kinds[starts[:, None] + np.arange(width)] != WORD
    window_indices, slot_offsets = np.nonzero(is_slot)
    token_indices = starts[window_indices] + slot_offsets
    fields = [
        slot_offsets,
        tokens.kinds[token_indices].astype(np.int64),
        tokens.values[token_indices].view(np.int64),
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["step", "kind", "value"]),
        lengths_to_offsets(is_slot.sum(axis=1)),
    )


def _select_signature_windows(windows_df: DataFrame, config: MatchConfig) -> DataFrame:
    """Return (item, hash) for signature windows. Any document that matches an item contains at least one of them.

    An item's most frequent windows are dropped as long as they span too few tokens to match on their own. This keeps
    an instruction prefix shared by thousands of items from joining every document that contains it to all of them.
    """
    counted_df = skew_aware_join(
        windows_df, windows_df.groupBy("hash").count(), ["hash"], "item", "inner"
    )
    by_frequency = Window.partitionBy("item").orderBy(desc("count"), "position")
    span = (
        F.max("position").over(by_frequency)
        + col("width")
        - F.min("position").over(by_frequency)
    )
    spans_df = counted_df.withColumn("span", span)
    return spans_df.where(col("span") >= config.needed(col("tokens"))).select(
        "item", "hash"
    )


def _build_bloom_filter(windows_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter (at most 32 MB) that prunes most corpus windows before the join, with no false negatives."""
    num_words = int(np.clip(1 << windows_df.count().bit_length(), *_BLOOM_FILTER_WORDS))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in _BLOOM_FILTER_SHIFTS
        )
    )
    nonzero_words = (
        windows_df.groupBy(pmod("hash", lit(num_words))).agg(bit_or(bitmask)).toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return words


def _bloom_might_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    hashes = hashes.view(np.int64)
    probed_words = words[hashes & (len(words) - 1)]
    all_bits_set = 1
    for shift in _BLOOM_FILTER_SHIFTS:
        all_bits_set = all_bits_set & (probed_words >> (hashes >> shift & 63))
    return all_bits_set == 1


def _aggregate_item_matches(matches_df: DataFrame, config: MatchConfig) -> DataFrame:
    def pair_slots(item_slot: Column, doc_slot: Column) -> Column:
        position = (col("position") + item_slot["step"]).alias("place")
        return struct(
            position,
            item_slot["kind"].alias("kind"),
            item_slot["value"].alias("was"),
            doc_slot["value"].alias("now"),
        )

    def count_conflicts(slots: Column, side: str) -> Column:
        pair_hashes = transform(slots, lambda slot: xxhash64(slot["was"], slot["now"]))
        return size(array_distinct(pair_hashes)) - size(array_distinct(slots[side]))

    def filter_by_kind(slots: Column, kind: int) -> Column:
        return F.filter(slots, lambda slot: slot["kind"] == kind)

    def collect_union(arrays: Column) -> Column:
        return array_distinct(flatten(collect_set(arrays)))

    # The collected sets are bounded: an alignment has at most one distinct match per item window.
    offset = (col("found_at") - col("position")).alias("distance")
    slots = col("slots")
    alignments_df = matches_df.groupBy("document", "item", "tokens", offset).agg(
        collect_union(sequence("position", col("position") + col("width") - 1)).alias(
            "covered"
        ),
        collect_union(zip_with("slots", "fillings", pair_slots)).alias("slots"),
    )
    names, units, numbers = (
        filter_by_kind(slots, kind) for kind in (NAME, UNIT, NUMBER)
    )
    units_consistent = count_conflicts(units, "was") <= config.conflict_share * size(
        units
    )
    names_consistent = count_conflicts(names, "was") + count_conflicts(
        names, "now"
    ) <= config.conflict_share * size(names)
    variant_matches_df = (
        alignments_df.where(units_consistent & names_consistent)
        .groupBy("document", "item", "tokens")
        .agg(
            size(collect_union(col("covered"))).alias("matched"),
            size(collect_union(slots["place"])).alias("matched_slots"),
            size(
                collect_union(
                    F.filter(slots, lambda slot: slot["was"] != slot["now"])["place"]
                )
            ).alias("changed"),
            bool_or(count_conflicts(numbers, "was") > 0).alias("splits_numbers"),
        )
    )

    token_count = col("tokens")
    matched = col("matched")
    changed = col("changed")
    matched_words = matched - col("matched_slots")
    has_enough_words = (matched_words >= config.word_share * matched) & (
        matched_words >= config.least_words
    )
    best_match = F.max(
        struct(
            (matched / token_count).alias("coverage"),
            (-changed).alias("kept"),
            matched,
            "splits_numbers",
        )
    )
    return (
        variant_matches_df.where(
            (matched >= config.needed(token_count))
            & (has_enough_words | (changed == 0))
        )
        .groupBy("document.key", "document.doc_id", "item.item_id")
        .agg(
            best_match["matched"].alias("matched_tokens"),
            best_match["coverage"].alias("coverage"),
            (-best_match["kept"]).alias("changed_slots"),
            best_match["splits_numbers"].alias("splits_numbers"),
        )
    )
