"""Spelling correction for search terms and grouping of brand spelling variants."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
)

from shelfrank.operators.components import find_connected_components
from shelfrank.operators.fields import stack_fields
from shelfrank.operators.partitioning import (
    skew_aware_join,
    repartition_if_small,
    top_n_per_group,
)
from shelfrank.operators.similarity_join import find_similar_pairs
from shelfrank.sources.store import Scratch


def with_corrections(judgements: DataFrame, corrections: DataFrame) -> DataFrame:
    """Add corrected_term by looking up the full search term, falling back to the original if there is no match."""
    joined = skew_aware_join(
        judgements, corrections, ["search_term"], spread_by="id", use_all_cores=True
    )
    return joined.withColumn(
        "corrected_term", coalesce("corrected_term", "search_term")
    )


def suggest_corrections(
    judgements: DataFrame, scratch: Scratch, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Suggest the most similar title word, subject to `threshold`, for each search word that appears in no title.

    Words are sequences of four or more ASCII letters. Ties are broken by highest frequency, then alphabetically.
    """
    texts = stack_fields(
        repartition_if_small(judgements),
        {"title": col("product_title"), "search": col("search_term")},
    )
    words = transform(
        regexp_extract_all("text", lit("[A-Za-z]{4,}"), 0), lambda word: lower(word)
    )
    word_counts = scratch.keep(
        texts.select("field", explode(array_distinct(words)).alias("word"))
        .groupBy("word")
        .agg(
            *(
                count_if(col("field") == field).alias(field)
                for field in ("title", "search")
            )
        )
    )
    unknown_words = word_counts.where(col("title") == 0).select(
        "word", col("search").alias("judgement_count")
    )
    title_words = (
        word_counts.where(col("title") > 0)
        .select("word", "title")
        .toDF("partner", "weight")
    )
    pairs = find_similar_pairs(unknown_words, title_words, threshold, scratch)
    best_matches = top_n_per_group(
        pairs, ["word"], [desc("similarity"), desc("weight"), "partner"], 1
    ).join(unknown_words, "word")
    return best_matches.select(
        "word", col("partner").alias("suggestion"), "similarity", "judgement_count"
    )


def group_brand_variants(
    brand_rows: DataFrame, scratch: Scratch, threshold: Fraction = Fraction(9, 10)
) -> DataFrame:
    """Return each distinct brand with its group's size and canonical (most frequent) spelling.

    Brands are normalised to lower-case ASCII letters and digits. Groups are the connected components of the
    similarity graph over these values. A brand that normalises to an empty string forms its own group.
    """
    normalized_brand = lower(regexp_replace("brand", "[^A-Za-z0-9]+", ""))
    brand_counts = (
        brand_rows.where(col("brand").isNotNull())
        .groupBy("brand")
        .agg(count("*").alias("row_count"))
    )
    spellings = scratch.keep(brand_counts.withColumn("node", normalized_brand))
    nodes = scratch.keep(spellings.where(col("node") != "").select("node").distinct())
    candidates = nodes.select("node", lit(1)).toDF("partner", "weight")
    edges = find_similar_pairs(
        nodes.toDF("word"), candidates, threshold, scratch
    ).select("word", "partner")

    group_key = when(col("node") == "", col("brand")).otherwise(
        coalesce("root", "node")
    )
    with_components = skew_aware_join(
        spellings,
        find_connected_components(edges, scratch),
        ["node"],
        spread_by="brand",
    )
    with_groups = scratch.keep(with_components.withColumn("group", group_key))
    group_stats = with_groups.groupBy("group").agg(
        F.min(struct(-col("row_count"), "brand"))["brand"].alias("canonical_brand"),
        count("*").alias("group_size"),
    )
    joined = skew_aware_join(with_groups, group_stats, ["group"], spread_by="brand")
    return joined.select("brand", "row_count", "canonical_brand", "group_size")
