"""Document quality rules, implemented with native Spark expressions only.

Lines shared by many documents of one host are removed as boilerplate. A document is rejected if too little text
remains afterwards, or if the original text is too short or too repetitive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    explode_outer,
    get,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfrank.functions.binding import let
from shelfrank.llm.tables import (
    document_key,
    unique_column_name,
    text_or_empty,
    join_sparse_findings,
)
from shelfrank.operators.partitioning import skew_aware_join
from shelfrank.sources.store import Scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `evaluate_quality`.

    A line is boilerplate for a host if it appears in more than `max_documents` of the host's documents, or in more
    than `max_share` of them and more than `few_documents`. The condition must still hold when counting only documents
    with at least `own_share` of their characters outside such lines. Otherwise near-duplicates, which share almost
    all their lines, would be stripped as boilerplate.

    A document is rejected if less than `min_share_left` of its characters remain. It fails the base rules if it has
    fewer than `min_words` words, or if more than `max_repeat_percent` of them are in repeated n-grams of `window` words.
    """

    max_documents: int = 50
    max_share: float = 0.05
    few_documents: int = 5
    own_share: float = 1 / 3
    min_share_left: float = 0.2
    min_words: int = 20
    max_repeat_percent: int = 30
    window: int = 8


def evaluate_quality(
    documents: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Apply the quality rules to `documents` (doc_id, text and the `host` column) and return every row.

    Adds or replaces the METRIC_COLUMNS of the original text, `base_failed`, `n_lines_removed`, `clean_text` and `kept`.

    Null text is treated as empty, so it has no words and is rejected. Rows with a null host are grouped as one host.
    Identical texts count as one document, so duplicates do not turn each other's lines into boilerplate. Lines without
    a letter or digit are never removed. Texts may have any length, doc_id may be null or duplicated, and empty input
    returns an empty result.
    """
    text = text_or_empty()
    metrics_col = unique_column_name(documents, "measures")

    def build_quality_columns(removal: Column) -> dict[str, Column]:
        metrics = {name: col(metrics_col)[name] for name in METRIC_COLUMNS}
        is_repetitive = (
            100 * metrics["n_repeat_words"]
            > rules.max_repeat_percent * metrics["n_words"]
        )
        base_failed = (metrics["n_words"] < rules.min_words) | is_repetitive
        n_chars = col(metrics_col)["n_chars"]
        is_mostly_boilerplate = coalesce(
            n_chars - removal["chars"] < rules.min_share_left * n_chars, lit(False)
        )
        return metrics | {
            "base_failed": base_failed,
            "n_lines_removed": coalesce(array_size(removal["numbers"]), lit(0)).cast(
                "long"
            ),
            "clean_text": when(removal.isNull(), col("text")).otherwise(
                _remove_lines(text, removal["numbers"])
            ),
            "kept": ~(base_failed | is_mostly_boilerplate),
        }

    def add_metrics(df: DataFrame) -> DataFrame:
        # The explode blocks predicate pushdown, which would otherwise recompute the metrics inside the pushed filter.
        return df.withColumn(
            metrics_col, explode_outer(array(compute_text_metrics(text, rules.window)))
        )

    with Scratch(documents.sparkSession, frees_shuffles=True) as scratch:
        removals = Scratch(documents.sparkSession).keep(
            _find_boilerplate_lines(documents, host, rules, scratch)
        )
    return join_sparse_findings(
        documents, document_key(host), removals, build_quality_columns, add_metrics
    ).drop(metrics_col)


def compute_text_metrics(text: Column, ngram_size: int = 8) -> Column:
    """Return a struct of n_chars and the METRIC_COLUMNS for non-null text. Words are delimited by ASCII whitespace.

    word_chars counts the code points in words, n_dup_lines the non-blank lines that duplicate an earlier line, and
    n_repeat_words the words covered by any n-gram of `ngram_size` words that occurs more than once.
    """

    def count_duplicate_lines(lines: Column) -> Column:
        return size(lines) - size(array_distinct(lines))

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_chars": length(text),
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
                count_duplicate_lines,
            ),
            "n_repeat_words": when(
                size(words) > ngram_size, _count_repeated_words(words, ngram_size)
            ).otherwise(0),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(regexp_extract_all(text, lit(WORD_PATTERN), 0), build_metrics)


def normalise_line(line: Column) -> Column:
    """Lowercase a line, strip non-alphanumerics and replace each number with 0, so dates and counters are ignored."""
    return lower(
        regexp_replace(regexp_replace(line, r"[^\p{L}\p{N}]+", ""), r"\p{N}+", "0")
    )


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    starts = sequence(lit(1), size(words) - ngram_size + 1)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, ngram_size))
    )

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, ngram_size)).alias("text"),
            start.alias("start"),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["text"].isin(
                get(sorted_ngrams, index - 1)["text"],
                get(sorted_ngrams, index + 1)["text"],
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        increments = transform(
            dup_starts,
            lambda start, index: least(
                start - get(dup_starts, index - 1), lit(ngram_size)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, count: acc + count)

    # Fast path: most texts have no duplicate n-gram hashes. Only the rest need an exact comparison of the n-grams.
    exact_count = let(
        let(sort_array(transform(starts, build_ngram)), find_duplicate_starts),
        count_covered_words,
    )
    return when(
        size(array_distinct(hashes)) == size(words) - ngram_size + 1, 0
    ).otherwise(exact_count)


def _find_boilerplate_lines(
    documents: DataFrame, host: str, rules: QualityRules, scratch: Scratch
) -> DataFrame:
    """Return the key, boilerplate line numbers and boilerplate character count of each affected document."""
    text = text_or_empty()
    key_columns = (
        document_key(host).alias("key"),
        xxhash64(host).alias("host"),
        xxhash64(text).alias("content"),
    )
    lines = scratch.keep(
        documents.select(*key_columns, length(text).alias("size"), text.alias("text"))
        .select(
            "key",
            "host",
            "content",
            "size",
            posexplode(split("text", "\n")).alias("number", "line"),
        )
        .where(col("line").rlike(r"[\p{L}\p{N}]"))
        .withColumns(
            {
                "chars": length("line") + 1,
                "line": xxhash64("host", normalise_line(col("line"))),
            }
        )
    )

    doc_frequency = col("documents")
    frequent_lines = lines.groupBy("host", "line").agg(
        count_distinct("content").alias("documents")
    )
    frequent_lines = scratch.keep(
        frequent_lines.where(
            doc_frequency > min(rules.few_documents, rules.max_documents)
        )
    )
    host_counts = scratch.keep(
        lines.groupBy("host").agg(count_distinct("content").alias("host_documents"))
    )
    threshold = least(rules.max_share * col("host_documents"), lit(rules.max_documents))
    candidates = skew_aware_join(
        frequent_lines, host_counts, ["host"], "line", "inner"
    ).withColumn("limit", threshold)
    candidates = scratch.keep(
        candidates.where("documents > limit").select("line", "limit")
    )

    occurrences = scratch.keep(
        skew_aware_join(lines, candidates, ["line"], "key", "inner").distinct()
    )
    unshared_chars = col("size") - F.sum("chars").over(Window.partitionBy("key"))
    eligible = occurrences.withColumn("own", unshared_chars).where(
        col("own") >= rules.own_share * col("size")
    )
    counts = eligible.groupBy("line", "limit").agg(
        count_distinct("content").alias("documents")
    )
    boilerplate = scratch.keep(counts.where("documents > limit").select("line"))
    removed_by_key = skew_aware_join(
        occurrences, boilerplate, ["line"], "key", "semi"
    ).groupBy("key")
    return removed_by_key.agg(
        collect_list("number").alias("numbers"), F.sum("chars").alias("chars")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: get(lines, index)), "\n"
        )

    return let(split(text, "\n"), join_remaining_lines)
