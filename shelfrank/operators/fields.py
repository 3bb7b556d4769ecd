"""Text field definitions and helpers to deduplicate texts and join results back to processed rows.

Product texts repeat in every judgement of a product, and popular search terms repeat in many. Expensive per-text
work therefore runs once, on the output of `deduplicate_texts`, and is joined back on a compact key.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    array,
    col,
    concat_ws,
    count,
    inline,
    lit,
    struct,
    when,
)

from shelfrank.functions.text import pack_fields, text_key
from shelfrank.operators.assemble import ROW_KEY
from shelfrank.operators.partitioning import skew_aware_join, estimate_task_count
from shelfrank.sources.store import Scratch

# Separator and source columns per field. An empty separator merges the words at column boundaries.
FIELDS = {
    "title": ("", "product_title"),
    "description": ("", "product_description"),
    "search_term": ("", "search_term"),
    "brand": ("", "brand"),
    "description_brand": (" ", "product_description", "brand"),
    "combined": ("", "product_title", "product_description", "brand"),
}


def field_text(field: str) -> Column:
    return concat_ws(*FIELDS[field])


def field_texts(fields: Iterable[str]) -> dict[str, Column]:
    return {field: field_text(field) for field in fields}


def build_composite_texts(processed_df: DataFrame) -> DataFrame:
    """Build the texts that combine multiple columns of a processed row."""
    return processed_df.select(
        *ROW_KEY,
        pack_fields("search_term", "product_title", "product_description").alias(
            "product_info"
        ),
        pack_fields("search_term", "brand", "product_title").alias("attr"),
        field_text("description_brand").alias("prod_desc_merge"),
        field_text("combined").alias("combined"),
    )


def stack_fields(
    df: DataFrame, texts: Mapping[str, Column], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the texts into `field` and `text` in a single scan, with one row per input row and field."""
    entries = (
        struct(lit(field).alias("field"), text.alias("text"))
        for field, text in texts.items()
    )
    return df.select(*keep_cols, inline(array(*entries)))


def deduplicate_texts(df: DataFrame, texts: Mapping[str, Column]) -> DataFrame:
    """Return each distinct (`field`, `text`) pair with its `text_key` and its row count as `copies`."""
    counts_df = (
        stack_fields(df, texts).groupBy("field", "text").agg(count("*").alias("copies"))
    )
    return counts_df.withColumn("text_key", text_key(col("text")))


def select_text_keys(
    df: DataFrame, texts: Mapping[str, Column], keep_cols: Sequence[str]
) -> DataFrame:
    """Return a narrow projection with `keep_cols` and a `<field>_key` join key for each text."""
    return df.select(
        *keep_cols,
        *(text_key(text).alias(f"{field}_key") for field, text in texts.items()),
    )


def stack_text_keys(keys_df: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Unpivot the given fields of a `select_text_keys` result into `id`, `brand_no`, `field` and `text_key`."""
    keys = {field: col(f"{field}_key") for field in fields}
    return stack_fields(keys_df, keys, ROW_KEY).withColumnRenamed("text", "text_key")


def join_by_text_key(
    df: DataFrame, field: str, lookup_df: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Left join `lookup_df` on the `text_key` of one field.

    `keys_df` is the `select_text_keys` result that `df` is derived from.
    """
    key = f"{field}_key"
    return skew_aware_join(
        df,
        lookup_df.withColumnRenamed("text_key", key),
        [key],
        spread_by="id",
        keys_from=keys_df,
    )


def join_field_vectors(
    df: DataFrame, vectors: Mapping[str, DataFrame], keys_df: DataFrame
) -> DataFrame:
    """Add one vector column per field, named after it, from that field's (`text_key`, `vector`) table.

    This is the multi-field version of `join_by_text_key`. Vectors are looked up once per distinct combination
    of texts, so each input row is shuffled only once and without any vectors attached.
    """
    composite_key = struct(*(f"{field}_key" for field in vectors))
    df = df.withColumn("together", composite_key)
    keys_df = keys_df.select(composite_key.alias("together"))
    entries = (
        struct(lit(field), col(f"together.{field}_key").alias("text_key"))
        for field in vectors
    )
    field_keys_df = keys_df.distinct().select(
        "together", inline(array(*entries)).alias("field", "text_key")
    )
    lookup_df = reduce(
        DataFrame.unionByName,
        (
            field_df.withColumn("field", lit(field))
            for field, field_df in vectors.items()
        ),
    )
    matched_df = skew_aware_join(
        field_keys_df,
        lookup_df,
        ["text_key", "field"],
        spread_by="together",
        how="inner",
    )
    columns = (
        any_value(when(col("field") == field, col("vector")), True).alias(field)
        for field in vectors
    )
    pivoted_df = (
        matched_df.repartition(estimate_task_count(lookup_df), "together")
        .groupBy("together")
        .agg(*columns)
    )
    pivoted_df = Scratch(df.sparkSession, frees_shuffles=True).keep(pivoted_df)
    return skew_aware_join(
        df, pivoted_df, ["together"], spread_by="id", keys_from=keys_df
    ).drop("together")
