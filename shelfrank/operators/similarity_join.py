"""Exact string similarity join that avoids both a cross join and enumerating every similar pair.

The similarity of two words is twice the length of their longest common subsequence (LCS) divided by the sum of
their lengths. Short words use the subsequence itself as the join key: each is exploded into the subsequences it
could share with a similar word. The shortest candidate for a given subsequence is the most similar, so only
that one is kept, however many words share the subsequence.

Long words have too many subsequences, so they are joined on segments of the LCS instead: at least one run of six
or more consecutive LCS characters lies close together in both words. The resulting candidate pairs are then scored.
"""

from __future__ import annotations

import itertools
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    concat,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    min_by,
    overlay,
    sequence,
    split,
    struct,
    transform,
    when,
)

from shelfrank.functions.similarity import alignment
from shelfrank.functions.text import text_key
from shelfrank.functions.vectors import array_literal
from shelfrank.operators.partitioning import skew_aware_join, repartition_if_small
from shelfrank.sources.store import Scratch

_MAX_SUBSEQUENCES = 10_000
_MAX_SHAPES = 60


def find_similar_pairs(
    words: DataFrame, candidates: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Return (word, partner, weight, similarity) for a subset of the pairs that meet the threshold.

    The subset has two guarantees. First, it includes each word's best match with its exact similarity, with ties
    broken by higher weight and then lexicographic order; other similarities may be underestimated. Second, for a
    self-join, the pairs form the same connected components as the full set of similar pairs.

    `words` must have distinct, non-empty `word` values, and `candidates` distinct, non-empty `partner` values
    with a `weight`. Both inputs are scanned multiple times.
    """
    if not Fraction(1, 2) < threshold < 1:
        raise ValueError("the threshold must lie above 1/2 and below 1")
    bounds = _LengthBounds(threshold)
    words = words.select("word")
    partners = candidates.select("partner")
    lengths = F.length("word"), F.length("partner")

    sort_key = struct(F.length("partner"), -col("weight"), "partner")
    best_candidates = _explode_subsequences(candidates, "partner", bounds).groupBy(
        "subsequence"
    )
    best_candidates = best_candidates.agg(
        min_by(struct("partner", "weight"), sort_key).alias("champion")
    )
    short_pairs = (
        _explode_subsequences(words, "word", bounds)
        # Force a sort-merge join: Spark's size estimate ignores the explode and would trigger a broadcast.
        .join(scratch.keep(best_candidates).hint("merge"), "subsequence").select(
            "word", "champion.*", F.length("subsequence").alias("common")
        )
    )
    long_pairs = scratch.keep(
        find_segment_candidates(words, partners, threshold, scratch).distinct()
    )
    for side, df in (("word", words), ("partner", candidates)):
        keyed_df = df.withColumn(f"{side}_key", text_key(col(side)))
        long_pairs = skew_aware_join(
            long_pairs,
            keyed_df,
            [f"{side}_key"],
            "partner_key" if side == "word" else "word",
            "inner",
        )
    long_pairs = long_pairs.select(
        "word",
        "partner",
        "weight",
        alignment("word", "partner")["common"].alias("common"),
    )
    return (
        short_pairs.unionByName(long_pairs)
        .where(bounds.holds(col("common"), *lengths))
        .groupBy("word", "partner", "weight")
        .agg((2 * F.max("common") / (lengths[0] + lengths[1])).alias("similarity"))
    )


class _LengthBounds:
    """Length bounds derived from a similarity threshold using exact arithmetic."""

    def __init__(self, threshold: Fraction):
        self.threshold = threshold
        self.least_kept = threshold / (2 - threshold)
        self.shortest_long = next(
            n for n in itertools.count(1) if self._choices(n) > _MAX_SUBSEQUENCES
        )
        self.most_deletions = self._deletions(self.shortest_long - 1)
        self.least_common = math.ceil(self.shortest_long * self.least_kept)
        widths = (
            width
            for width in range(2, self.least_common + 1)
            if self._shape_count(width) <= _MAX_SHAPES
        )
        self.piece_width = max(widths, default=2)
        self.most_skips = self._skips(self.piece_width)

    def holds(
        self, lcs_length: Column, left_length: Column, right_length: Column
    ) -> Column:
        """Check whether two words with the given lengths and LCS length meet the similarity threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return 2 * denominator * lcs_length.cast("long") >= numerator * (
            left_length + right_length
        ).cast("long")

    def band(self, length: Column) -> Column:
        """Return a length band such that any longer, similar word falls in the same band or the next."""
        return floor(log(length) / (1.001 * -math.log(self.least_kept)))

    def shapes(self) -> list[tuple[int, ...]]:
        """Return all patterns of one-based character positions a segment can occupy, relative to its start."""
        later_positions = range(2, self.piece_width + self.most_skips + 1)
        return [
            (1, *rest)
            for rest in itertools.combinations(later_positions, self.piece_width - 1)
        ]

    def _skips(self, width: int) -> int:
        """Return the maximum total characters skipped in the best common segment of a long word and a similar word.

        A common subsequence of c characters skips at most 2c(1 - threshold) / threshold characters and contains
        (c - 1) // (width - 1) segments that overlap only at their endpoints. The worst case occurs for small c.
        """
        skips_per_char = 2 * (1 - self.threshold) / self.threshold
        lcs_lengths = range(
            self.least_common,
            self.least_common + 2 * width * skips_per_char.denominator,
        )
        return max(
            math.floor(lcs_length * skips_per_char) // ((lcs_length - 1) // (width - 1))
            for lcs_length in lcs_lengths
        )

    def _shape_count(self, width: int) -> int:
        return math.comb(width - 1 + self._skips(width), width - 1)

    def _deletions(self, length: int) -> int:
        return length - math.ceil(length * self.least_kept)

    def _choices(self, length: int) -> int:
        return sum(
            math.comb(length, num_deletions)
            for num_deletions in range(self._deletions(length) + 1)
        )


def _explode_subsequences(
    df: DataFrame, column: str, bounds: _LengthBounds
) -> DataFrame:
    """Explode each short word into one row per subsequence that is similar to the word itself.

    Characters are deleted from right to left; `cut` is the last deleted position, or 0 to stop deleting.
    """
    length = F.length(column)
    subsequence = col("subsequence")
    delete_pos = col("cut")
    exploded_df = repartition_if_small(df.where(length < bounds.shortest_long))
    exploded_df = exploded_df.withColumns(
        {"subsequence": col(column), "cut": length + 1}
    )
    next_length = F.length(subsequence) - 1
    can_delete = (delete_pos > 0) & bounds.holds(next_length, next_length, length)
    for _ in range(bounds.most_deletions):
        exploded_df = exploded_df.withColumn(
            "cut",
            explode(sequence(lit(0), when(can_delete, delete_pos - 1).otherwise(0))),
        )
        exploded_df = exploded_df.withColumn(
            "subsequence",
            when(
                delete_pos > 0, overlay(subsequence, lit(""), delete_pos, 1)
            ).otherwise(subsequence),
        )
    return exploded_df.drop("cut")


def _explode_segments(words: DataFrame, bounds: _LengthBounds) -> DataFrame:
    """Return `key`, `size`, `piece` and minimum `skips` for each segment of the words that could match a long word."""
    word = col(words.columns[0])
    width = bounds.piece_width
    starts = sequence(lit(1), F.size("letters") - width + 1)
    sliding_windows = transform(
        starts, lambda start: F.slice("letters", start, width + bounds.most_skips)
    )
    segment = concat(*(element_at("stretch", col("shape")[i]) for i in range(width)))
    return (
        repartition_if_small(words.where(F.length(word) >= bounds.least_common))
        .select(
            text_key(word).alias("key"),
            F.length(word).alias("size"),
            split(word, "").alias("letters"),
        )
        .select("key", "size", explode(sliding_windows).alias("stretch"))
        .withColumn("shape", explode(array_literal(bounds.shapes(), "array<int>")))
        .where(array_max("shape") <= F.size("stretch"))
        .groupBy("key", "size", segment.alias("piece"))
        .agg((F.min(array_max("shape")) - width).alias("skips"))
    )


def find_segment_candidates(
    words: DataFrame, partners: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Return (word_key, partner_key) for all candidate pairs involving a long word, with one row per shared segment."""
    bounds = _LengthBounds(threshold)
    size = col("size")
    partner_size = col("partner_size")
    word_segments = scratch.keep(
        _explode_segments(words, bounds).withColumn("band", bounds.band(size))
    )
    partner_segments = scratch.keep(
        _explode_segments(partners, bounds).toDF(
            "partner_key", "partner_size", "piece", "partner_skips"
        )
    )
    adjacent_bands = explode(
        sequence(bounds.band(partner_size) - 1, bounds.band(partner_size) + 1)
    )
    return (
        skew_aware_join(
            word_segments,
            partner_segments.withColumn("band", adjacent_bands),
            ["piece", "band"],
            spread_by="key",
            how="inner",
        )
        .where(col("skips") + col("partner_skips") <= bounds.most_skips)
        .where(greatest(size, partner_size) >= bounds.shortest_long)
        .where(bounds.holds(least(size, partner_size), size, partner_size))
        .select(col("key").alias("word_key"), "partner_key")
    )
