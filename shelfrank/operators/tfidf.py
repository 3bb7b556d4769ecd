"""DataFrame-based TF-IDF over word n-grams. The vocabulary is never capped, hashed or collected to the driver.

Each field is fitted independently. Each distinct text is one row of `documents` and is counted `copies` times.
Ids are unique within a field and do not depend on its name, so the same texts always produce the same model.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    approx_count_distinct,
    array,
    array_compact,
    array_position,
    arrays_zip,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    inline_outer,
    lit,
    log,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from shelfrank.functions.binding import let
from shelfrank.kernels.arrays import to_contiguous_array
from shelfrank.operators import parcels
from shelfrank.operators.assemble import ROW_KEY
from shelfrank.operators.fields import join_by_text_key
from shelfrank.operators.lookup import LookupMatches, lookup_by_shard
from shelfrank.operators.partitioning import (
    skew_aware_join,
    id_hash,
    estimate_task_count,
    with_surrogate_ids,
)
from shelfrank.session import MAX_INLINE_WORDS
from shelfrank.sources.reports import create_small_dataframe
from shelfrank.sources.store import Scratch

FIELDS = ("title", "search_term", "description_brand")
TERM_LENGTHS = (1, 2)

_TOKEN_PATTERN = r"[\p{L}\p{N}]{2,}"
_TEXT_COLUMNS = ("text_id", "text_key", "copies")
_ENTRY_TYPES = {
    "term_id": "long",
    "term": "string",
    "term_count": "long",
    "weight": "double",
}
_TERM_BUCKETS_PER_TASK = 2
# Each page is one Spark bitmap. The total size is capped at 16 MiB.
_PAGE_BITS = 1 << 15
_MOST_PAGES = 1 << 12
_BITS_PER_TERM = 8


def documents(
    texts: DataFrame, stop_words: DataFrame, term_lengths: Sequence[int] = TERM_LENGTHS
) -> DataFrame:
    """Add a text_id to the output of `deduplicate_texts` and replace each text with its terms."""
    return with_terms(
        with_surrogate_ids(texts, "text_id", ["text_key"], ["field"]),
        stop_words,
        term_lengths,
    ).drop("text")


def with_terms(
    texts: DataFrame, stop_words: DataFrame, term_lengths: Sequence[int] = TERM_LENGTHS
) -> DataFrame:
    """Add an array of (term, term_count) for each processed `text`. Rows are keyed by field and text_key.

    Tokens are sequences of two or more letters or digits, excluding stop words. Terms are the n-grams
    of these tokens for each n in `term_lengths`.
    """
    terms = concat(*(_ngrams(length) for length in sorted(set(term_lengths))))
    return (
        _with_tokens(texts, stop_words)
        .withColumn("terms", let(sort_array(terms), _run_length_encode))
        .drop("tokens")
    )


def _ngrams(length: int) -> Column:
    """Build all n-grams of the given length from the `tokens` column."""
    ngrams = col("tokens")
    for start in range(2, length + 1):
        next_tokens = F.slice("tokens", start, size("tokens"))
        ngrams = zip_with(
            ngrams, next_tokens, lambda prefix, token: concat(prefix, lit(" "), token)
        )
    return array_compact(ngrams) if length > 1 else ngrams


def _run_length_encode(ordered: Column) -> Column:
    """Run-length encode a sorted array as (term, term_count) structs."""
    end_markers = transform(
        ordered,
        lambda term, index: when(~term.eqNullSafe(get(ordered, index + 1)), index),
    )

    def encode_runs(run_ends: Column) -> Column:
        def encode_run(end: Column, index: Column) -> Column:
            length = end - coalesce(get(run_ends, index - 1), lit(-1))
            return struct(
                get(ordered, end).alias("term"), length.cast("long").alias("term_count")
            )

        return transform(run_ends, encode_run)

    return let(array_compact(end_markers), encode_runs)


def _with_tokens(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Tokenise texts and remove stop words. A short stop word list is inlined; a long one is anti-joined."""
    raw_tokens = regexp_extract_all("text", lit(_TOKEN_PATTERN), 0)
    limit = MAX_INLINE_WORDS.of(texts.sparkSession)
    inline_stop_words = [row.word for row in stop_words.take(limit + 1)]
    if len(inline_stop_words) <= limit:
        return texts.withColumn(
            "tokens", F.filter(raw_tokens, lambda token: ~token.isin(inline_stop_words))
        )
    exploded_tokens = texts.select(
        "field", "text_key", posexplode(raw_tokens).alias("position", "word")
    )
    filtered_tokens = (
        skew_aware_join(
            exploded_tokens, stop_words, ["word"], spread_by="text_key", how="left_anti"
        )
        .groupBy("field", "text_key")
        .agg(
            sort_array(collect_list(struct("position", "word")))["word"].alias("tokens")
        )
    )
    return texts.join(filtered_tokens, ["field", "text_key"], "left").withColumn(
        "tokens", coalesce("tokens", array())
    )


def build_vocabulary(docs: DataFrame) -> DataFrame:
    """Return field, term, term_id, document_count and the smoothed idf, ln((1 + n) / (1 + count)) + 1."""
    field_totals = docs.groupBy("field").agg(F.sum("copies").alias("documents"))
    doc_frequencies = _compute_document_frequencies(docs)
    idf = log((1 + col("documents")) / (1 + col("document_count"))) + 1
    vocabulary = (
        doc_frequencies.join(broadcast(field_totals), "field")
        .withColumn("idf", idf)
        .drop("documents")
    )
    return with_surrogate_ids(vocabulary, "term_id", ["term"], ["field"])


def _compute_document_frequencies(docs: DataFrame) -> DataFrame:
    """Return field, term and document_count. Counts are pre-aggregated per batch, then merged by term."""
    num_buckets = _TERM_BUCKETS_PER_TASK * estimate_task_count(docs)
    keys = ["field", "term"]

    def sum_by_term(counts: pa.Table) -> pa.Table:
        sums = counts.group_by(keys, use_threads=False).aggregate(
            [("document_count", "sum")]
        )
        return sums.select([*keys, "document_count_sum"]).rename_columns(
            [*keys, "document_count"]
        )

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in parcels.coalesce_batches(batches):
            terms = to_contiguous_array(chunk["term"])
            counts = chunk.select(["field", "document_count"]).take(
                pc.list_parent_indices(terms)
            )
            counts = sum_by_term(counts.append_column("term", terms.flatten()))
            yield from parcels.pack_by_text_key(
                counts, "term", num_buckets
            ).to_batches()

    def merge_counts(bucket: pa.Table) -> pa.Table:
        return sum_by_term(pa.concat_tables(parcels.unpack_parcels(bucket["parcel"])))

    partial_counts = docs.select(
        "field", col("copies").alias("document_count"), "terms.term"
    ).mapInArrow(compute_partial_counts, parcels.PARCEL_SCHEMA)
    return parcels.group_by_address(partial_counts, num_buckets).applyInArrow(
        merge_counts, "field string, term string, document_count long"
    )


def weights(
    docs: DataFrame,
    vocabulary: DataFrame,
    passthrough_cols: Sequence[str] = _TEXT_COLUMNS,
) -> DataFrame:
    """Return one row per document and in-vocabulary term, with term_count and the L2-normalised weight.

    The first of `passthrough_cols` must identify a document within its field. Nothing is materialised, but every
    entry is shuffled twice. This suits short texts such as searches; use `compute_weight_lists` for long ones.
    """
    raw_weight = col("term_count") * col("idf")
    l2_norm = sqrt(
        F.sum(raw_weight * raw_weight).over(
            Window.partitionBy(passthrough_cols[0], "field")
        )
    )
    # A plain inline would make Spark compute the terms a second time to filter out empty arrays.
    counts = docs.select("field", *passthrough_cols, inline_outer("terms"))
    with_idf = skew_aware_join(
        counts,
        vocabulary,
        ["term", "field"],
        spread_by=passthrough_cols[0],
        how="inner",
    )
    return with_idf.select(
        "field",
        *passthrough_cols,
        "term_id",
        "term",
        "term_count",
        (raw_weight / l2_norm).alias("weight"),
    )


def compute_weight_lists(
    docs: DataFrame,
    vocabulary: DataFrame,
    passthrough_cols: Sequence[str] = _TEXT_COLUMNS,
) -> DataFrame:
    """Compute `weights` as one row per document, with term_id, term, term_count and weight as parallel arrays.

    Documents are neither exploded nor shuffled; only the distinct terms of each batch of documents are shuffled.
    """

    def compute_batch_weights(rows: pa.Table, matches: LookupMatches) -> list[pa.Array]:
        counts = pc.list_flatten(rows["term_count"]).to_numpy()[matches.places]
        raw_weights = counts * matches.values["idf"].to_numpy()
        normalized_weights = (
            raw_weights
            / np.sqrt(np.bincount(matches.owners, raw_weights * raw_weights))[
                matches.owners
            ]
        )
        return [
            matches.per_row(values)
            for values in (
                matches.values["term_id"],
                matches.values["term"],
                counts,
                normalized_weights,
            )
        ]

    term_counts = docs.select(
        "field", *passthrough_cols, "terms.term", "terms.term_count"
    )
    idf_lookup = vocabulary.select("field", "term", "term_id", "idf")
    column_defs = map("{} array<{}>".format, _ENTRY_TYPES, _ENTRY_TYPES.values())
    return lookup_by_shard(
        term_counts,
        idf_lookup,
        "term",
        ["field", *passthrough_cols],
        compute_batch_weights,
        ", ".join(column_defs),
        within=["field"],
    )


def entries(weight_lists: DataFrame) -> DataFrame:
    """Explode the parallel arrays from `compute_weight_lists` into one row per document and term."""
    return weight_lists.select(
        *(name for name in weight_lists.columns if name not in _ENTRY_TYPES),
        inline(arrays_zip(*_ENTRY_TYPES)),
    )


def compute_pair_cosines(
    text_keys: DataFrame,
    docs: DataFrame,
    vocabulary: DataFrame,
    weight_lists: DataFrame,
    output_cols: Mapping[str, str],
) -> DataFrame:
    """Compute the cosine similarity between the search and each field in `output_cols`, using that field's idf for both.

    `text_keys` comes from `select_text_keys`. `weight_lists` comes from `compute_weight_lists` on these fields'
    documents and is read once, so it need not be materialised. Its weights are already L2-normalised, and only
    those of terms that may occur in a search are joined to the rows.
    """
    scratch = Scratch(text_keys.sparkSession, frees_shuffles=True)
    searches = docs.where(col("field") == "search_term")
    term_filter = _TermFilter.of(searches.select(explode("terms.term").alias("term")))
    searches = searches.withColumn("field", explode(lit(list(output_cols))))
    vocabulary = term_filter.rows(vocabulary)
    sparse_vector = struct("term_id", "weight")
    field_vectors = (
        any_value(when(col("field") == field_name, sparse_vector), True).alias(
            f"search_in_{field_name}"
        )
        for field_name in output_cols
    )
    searches = (
        compute_weight_lists(searches, vocabulary, ["text_key"])
        .groupBy("text_key")
        .agg(*field_vectors)
    )
    weight_lists = scratch.keep(
        term_filter.lists(weight_lists.select("field", "text_key", "term_id", "weight"))
    )
    rows = join_by_text_key(text_keys, "search_term", searches, text_keys)

    def multiply_weights(term_id: Column, weight: Column) -> Column:
        index = array_position("term_id", term_id).cast("int") - 1
        return weight * coalesce(get("weight", index), lit(0.0))

    for field, output_col in output_cols.items():
        field_weights = weight_lists.where(col("field") == field).select(
            "text_key", "term_id", "weight"
        )
        weight_products = zip_with(
            f"search_in_{field}.term_id", f"search_in_{field}.weight", multiply_weights
        )
        cosine = coalesce(
            aggregate(weight_products, lit(0.0), lambda acc, x: acc + x), lit(0.0)
        )
        rows = (
            join_by_text_key(rows, field, field_weights, text_keys)
            .withColumn(output_col, cosine)
            .drop("term_id", "weight")
        )
    return rows.select(*ROW_KEY, *output_cols.values())


class _TermFilter(NamedTuple):
    """A single-hash Bloom filter over terms, shared by all fields. The low bits of a term_id are a hash of its term.

    These bits index a bitmap of bounded size. False positives increase as it fills; there are no false negatives.
    """

    bitmap: Broadcast

    @classmethod
    def of(cls, terms: DataFrame) -> _TermFilter:
        distinct_count = terms.agg(approx_count_distinct("term")).first()[0]
        num_pages = min(
            1 << (_BITS_PER_TERM * distinct_count // _PAGE_BITS).bit_length(),
            _MOST_PAGES,
        )
        bit_index = id_hash(["term"]) % (num_pages * _PAGE_BITS)
        bitmap = np.zeros((num_pages, _PAGE_BITS // 8), np.uint8)
        page_bitmaps = terms.groupBy(floor(bit_index / _PAGE_BITS)).agg(
            bitmap_construct_agg(bit_index % _PAGE_BITS)
        )
        for page, bits in page_bitmaps.collect():
            bitmap[page] = np.frombuffer(bits, np.uint8)
        return cls(terms.sparkSession.sparkContext.broadcast(bitmap.ravel()))

    def rows(self, df: DataFrame) -> DataFrame:
        """Return the rows whose term_id passes the filter."""

        def filter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (batch.take(self._passing(batch["term_id"])) for batch in batches)

        return df.mapInArrow(filter_rows, df.schema)

    def lists(self, df: DataFrame) -> DataFrame:
        """Filter the parallel term_id and weight arrays by term_id, without dropping any rows."""

        def filter_arrays(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                match_indices = self._passing(batch["term_id"].flatten())
                row_indices = pc.list_parent_indices(batch["term_id"]).to_numpy()[
                    match_indices
                ]
                offsets = np.searchsorted(
                    row_indices, np.arange(len(batch) + 1)
                ).astype(np.int32)
                for name in ("term_id", "weight"):
                    filtered = pa.ListArray.from_arrays(
                        offsets, batch[name].flatten().take(match_indices)
                    )
                    batch = batch.set_column(
                        batch.schema.get_field_index(name), name, filtered
                    )
                yield batch

        return df.mapInArrow(filter_arrays, df.schema.toNullable())

    def _passing(self, term_ids: pa.Array) -> np.ndarray:
        bit_indices = term_ids.to_numpy() % (8 * len(self.bitmap.value))
        return np.flatnonzero(
            self.bitmap.value[bit_indices >> 3] >> (bit_indices & 7) & 1
        )


def estimate_vocabulary_sizes(
    texts: DataFrame,
    stop_words: DataFrame,
    field_names: Iterable[str],
    term_lengths: Sequence[int] = TERM_LENGTHS,
) -> DataFrame:
    """Return exact occurrence counts and HyperLogLog estimates of distinct terms per field and term length.

    Takes the same texts as `with_terms`. They are scanned once, and only the sketches are shuffled.
    """
    ngram_structs = (
        struct(lit(length).alias("term_length"), _ngrams(length).alias("terms"))
        for length in term_lengths
    )
    terms_by_length = _with_tokens(texts, stop_words).select(
        "field", inline(array(*ngram_structs))
    )
    placeholder_rows = (
        (field, length, None) for field in field_names for length in term_lengths
    )
    return (
        terms_by_length.select("field", "term_length", explode("terms").alias("term"))
        .union(
            create_small_dataframe(
                texts.sparkSession,
                placeholder_rows,
                "field string, term_length int, term string",
            )
        )
        .groupBy("field", "term_length")
        .agg(
            count("term").alias("occurrences"),
            hll_sketch_estimate(hll_sketch_agg("term", 16)).alias("distinct_terms"),
        )
    )
