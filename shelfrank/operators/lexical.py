"""Word count, overlap and ratio features between a search term and a product. All inputs are processed texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    contains,
    count,
    count_distinct,
    count_if,
    explode,
    try_divide,
    when,
)

from shelfrank.functions.overlap import count_phrase_occurrences, count_matching_words
from shelfrank.functions.text import word_count, words

FEATURES = (
    "word_len_of_search_term",
    "word_len_of_title",
    "word_len_of_description",
    "word_len_of_brand",
    "query_in_title",
    "query_in_description",
    "word_in_title",
    "word_in_description",
    "query_title_len_prop",
    "query_desc_len_prop",
    "ratio_title",
    "ratio_description",
    "word_in_brand",
    "ratio_brand",
)
ATTRIBUTE_FEATURES = tuple(
    name.replace("brand", "value") for name in FEATURES if name != "ratio_brand"
)


def with_pair_features(df: DataFrame) -> DataFrame:
    """Add the eleven features that compare `search_term` with `product_title` and `product_description`."""
    query = col("search_term")
    title = col("product_title")
    description = col("product_description")
    counts = {
        "word_len_of_search_term": word_count(query),
        "word_len_of_title": word_count(title),
        "word_len_of_description": word_count(description),
        "query_in_title": count_phrase_occurrences(query, title),
        "query_in_description": count_phrase_occurrences(query, description),
        "word_in_title": count_matching_words(query, title),
        "word_in_description": count_matching_words(query, description),
    }
    ratio_numerators = {
        "query_title_len_prop": "word_len_of_title",
        "query_desc_len_prop": "word_len_of_description",
        "ratio_title": "word_in_title",
        "ratio_description": "word_in_description",
    }
    ratios = {
        name: try_divide(count_col, "word_len_of_search_term")
        for name, count_col in ratio_numerators.items()
    }
    return df.withColumns(counts).withColumns(ratios)


def with_attribute_features(df: DataFrame, column: str) -> DataFrame:
    """Add `word_len_of_<column>` and `word_in_<column>` for an attribute value column."""
    value = col(column)
    return df.withColumns(
        {
            f"word_len_of_{column}": word_count(value),
            f"word_in_{column}": count_matching_words(col("search_term"), value),
        }
    )


def with_features(df: DataFrame) -> DataFrame:
    """Add all `FEATURES` columns. Ratios with a zero denominator are null."""
    df = with_attribute_features(with_pair_features(df), "brand")
    return df.withColumn(
        "ratio_brand", try_divide("word_in_brand", "word_len_of_brand")
    )


def find_unmatched_words(df: DataFrame) -> DataFrame:
    """Return search words missing from a row's title, description and brand, with the mean relevance of such rows."""
    word = col("word")
    is_matched = (
        contains("product_title", word)
        | contains("brand", word)
        | contains("product_description", word)
    )
    return (
        df.withColumn("word", explode(array_distinct(words(col("search_term")))))
        .select("word", when(~is_matched, col("relevance")).alias("missed_mark"))
        .groupBy("word")
        .agg(
            count("*").alias("row_count"),
            count("missed_mark").alias("missed_count"),
            avg("missed_mark").alias("missed_relevance"),
        )
        .where(col("missed_count") > 0)
    )


def summarize_attribute_matches(df: DataFrame) -> DataFrame:
    """Count values that match a search word per attribute name, with the mean relevance with and without a match."""
    is_matched = col("word_in_value") > 0
    relevance = col("relevance")
    return (
        df.where(col("name").isNotNull())
        .groupBy("name")
        .agg(
            count("*").alias("pair_count"),
            count_if(is_matched).alias("matched_count"),
            count_distinct("product_uid").alias("product_count"),
            avg(when(is_matched, relevance)).alias("matched_relevance"),
            avg(when(~is_matched, relevance)).alias("unmatched_relevance"),
        )
    )
