"""The tokenised corpus used to train embeddings, and the counts and weights derived from it.

Texts are deduplicated, with their frequency stored in `copies`. Occurrence counts are weighted by that frequency.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    greatest,
    inline_outer,
    least,
    lit,
    log,
    posexplode,
    size,
    struct,
    try_divide,
    when,
)

from shelfrank.functions.text import words
from shelfrank.functions.vectors import fill_null_vector
from shelfrank.operators.lookup import LookupMatches, lookup_by_shard
from shelfrank.operators.lsa import scale_rows_by_copies, get_text_projections
from shelfrank.operators.partitioning import skew_aware_join, with_surrogate_ids
from shelfrank.operators.svd import truncated_svd
from shelfrank.sources.reports import create_small_dataframe
from shelfrank.sources.store import Scratch

FIELDS = ("title", "description", "search_term", "brand")
MIN_COUNT = 2
WINDOW = 5


def count_words(texts_df: DataFrame) -> DataFrame:
    """Count words in the output of `deduplicate_texts`, returning word, occurrences and word_id."""
    counts_df = (
        texts_df.select("copies", explode(words(col("text"))).alias("word"))
        .groupBy("word")
        .agg(F.sum("copies").alias("occurrences"))
    )
    return with_surrogate_ids(counts_df, "word_id", ["word"])


def encode(texts_df: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Deduplicate texts across fields and encode them, returning text_key, text_id, copies and word_ids.

    Out-of-vocabulary words are removed without leaving gaps. Texts with no remaining words are dropped.
    """

    def get_word_ids(_: pa.Table, matches: LookupMatches) -> list[pa.Array]:
        return [matches.per_row(matches.values["word_id"])]

    distinct_df = texts_df.groupBy("text_key", "text").agg(
        F.sum("copies").alias("copies")
    )
    tokens_df = distinct_df.select(
        "text_key", "copies", words(col("text")).alias("word")
    )
    passthrough_columns = ["text_key", "copies"]
    encoded_df = lookup_by_shard(
        tokens_df,
        vocabulary_df.select("word", "word_id"),
        "word",
        passthrough_columns,
        get_word_ids,
        "word_ids array<long>",
    )
    return with_surrogate_ids(
        encoded_df.where(size("word_ids") > 0), "text_id", ["text_key"]
    )


def count_cooccurrences(encoded_df: DataFrame, window_size: int = WINDOW) -> DataFrame:
    """Return word_id, context_id and pair_count over all ordered pairs of positions at most `window_size` apart."""
    first, second = col("first"), col("second")
    unordered_df = (
        encoded_df.select(
            "copies", "word_ids", posexplode("word_ids").alias("position", "first")
        )
        .select(
            "copies",
            first,
            explode(F.slice("word_ids", col("position") + 2, window_size)).alias(
                "second"
            ),
        )
        .groupBy(
            least(first, second).alias("low"), greatest(first, second).alias("high")
        )
        .agg(
            F.sum(when(first == second, 2).otherwise(1) * col("copies")).alias(
                "pair_count"
            )
        )
    )
    context_id = when(col("word_id") == col("low"), col("high")).otherwise(col("low"))
    symmetric_df = unordered_df.withColumn(
        "word_id", explode(array_distinct(array("low", "high")))
    )
    return symmetric_df.select("word_id", context_id.alias("context_id"), "pair_count")


def _ppmi(
    joint_column: str, total: Column, left_column: str, right_column: str
) -> Column:
    joint_count, left_count, right_count = (
        col(name).cast("double") for name in (joint_column, left_column, right_column)
    )
    return greatest(
        log(joint_count * total / (left_count * right_count)), lit(0.0)
    ).alias("ppmi")


def sum_cooccurrences(pairs_df: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Sum the output of `count_cooccurrences` per word, returning word_id, word and total."""
    totals_df = pairs_df.groupBy("word_id").agg(F.sum("pair_count").alias("total"))
    return totals_df.join(vocabulary_df, "word_id").select("word_id", "word", "total")


def compute_pair_ppmi(pairs_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Add word, context_word and their positive pointwise mutual information (PPMI) to `count_cooccurrences` rows.

    The matrix is symmetric, so only the upper triangle goes through the joins and is mirrored afterwards.
    """
    ppmi = _ppmi(
        "pair_count", totals_df.agg(F.sum("total")).scalar(), "total", "context_total"
    )
    upper_df = pairs_df.where("word_id <= context_id")
    contexts_df = totals_df.toDF("context_id", "context_word", "context_total")
    joined_df = skew_aware_join(
        upper_df, totals_df, ["word_id"], spread_by="context_id", how="inner"
    )
    joined_df = skew_aware_join(
        joined_df,
        contexts_df,
        ["context_id"],
        spread_by="word_id",
        how="inner",
        keys_from=upper_df,
    )
    column_swaps = {
        "word_id": "context_id",
        "context_id": "word_id",
        "word": "context_word",
        "context_word": "word",
    }
    pair = struct(*column_swaps)
    mirrored = struct(
        *(col(source).alias(name) for name, source in column_swaps.items())
    )
    ordered_pairs = when(col("word_id") == col("context_id"), array(pair)).otherwise(
        array(pair, mirrored)
    )
    return joined_df.withColumn("ppmi", ppmi).select(
        inline_outer(ordered_pairs), "pair_count", "ppmi"
    )


def compute_text_ppmi(encoded_df: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Compute word_count and positive pointwise mutual information for each distinct (text, word) pair."""
    ppmi = _ppmi(
        "word_count",
        vocabulary_df.agg(F.sum("occurrences")).scalar(),
        "length",
        "occurrences",
    )
    text_columns = ["text_id", "text_key", "copies"]
    counts_df = (
        encoded_df.withColumn("length", size("word_ids"))
        .select(*text_columns, "length", explode("word_ids").alias("word_id"))
        .groupBy(*text_columns, "length", "word_id")
        .agg(count("*").alias("word_count"))
    )
    joined_df = skew_aware_join(
        counts_df, vocabulary_df, ["word_id"], spread_by="text_id", how="inner"
    )
    return joined_df.select(*text_columns, "word_id", "word", "word_count", ppmi)


def ppmi_word_vectors(
    ppmi_df: DataFrame, vocabulary_df: DataFrame, dim: int, scratch: Scratch
) -> DataFrame:
    """Return word and embedding from a truncated SVD of the `compute_pair_ppmi` matrix (Levy and Goldberg, 2014)."""
    entries_df = (
        ppmi_df.where(col("ppmi") > 0)
        .select("word_id", "context_id", "ppmi")
        .toDF("row", "column", "value")
    )
    vectors_df = truncated_svd(
        scratch.keep(entries_df), dim, seed=0, scratch=scratch
    ).projections
    return vocabulary_df.join(
        vectors_df.withColumnRenamed("id", "word_id"), "word_id", "left"
    ).select("word", fill_null_vector(col("vector"), dim).alias("embedding"))


def ppmi_text_vectors(
    ppmi_df: DataFrame, encoded_df: DataFrame, dim: int, scratch: Scratch
) -> DataFrame:
    """Return text_key and embedding from a truncated SVD of the `compute_text_ppmi` matrix, weighted by `copies`."""
    entries_df = scale_rows_by_copies(ppmi_df.where(col("ppmi") > 0), "word_id", "ppmi")
    decomposition = truncated_svd(
        scratch.keep(entries_df), dim, seed=0, scratch=scratch
    )
    return get_text_projections(decomposition, encoded_df).toDF("text_key", "embedding")


def coverage(texts_df: DataFrame, model_words_df: DataFrame) -> DataFrame:
    """Compute a word model's vocabulary coverage of the words and texts in each corpus field."""
    is_known = col("known").isNotNull()
    copies = col("copies")
    tokens_df = texts_df.select(
        "field", "text_key", copies, explode_outer(words(col("text"))).alias("word")
    )
    vocabulary_df = model_words_df.select("word", lit(True).alias("known"))
    occurrences_df = skew_aware_join(
        tokens_df, vocabulary_df, ["word"], spread_by="text_key"
    )
    word_stats_df = (
        occurrences_df.where(col("word").isNotNull())
        .groupBy("field", "word", "known")
        .agg(F.sum(copies).alias("copies"))
        .groupBy("field")
        .agg(
            F.sum(copies).alias("word_count"),
            F.sum(when(is_known, copies)).alias("known_count"),
            count("*").alias("distinct_words"),
            count_if(~is_known).alias("distinct_unknown"),
        )
    )
    text_stats_df = (
        occurrences_df.groupBy("field", "text_key", "copies")
        .agg(F.max("known").alias("known"))
        .where(~is_known)
        .groupBy("field")
        .agg(F.sum(copies).alias("uncovered_texts"))
    )
    fields_df = create_small_dataframe(
        texts_df.sparkSession, ((name,) for name in FIELDS), "field string"
    )
    counts_df = (
        fields_df.join(word_stats_df, "field", "left")
        .join(text_stats_df, "field", "left")
        .fillna(0)
    )
    return counts_df.withColumn("coverage", try_divide("known_count", "word_count"))
