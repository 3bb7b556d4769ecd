"""Joins that give search-product pairs the texts of their product."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from shelfrank.functions.text import (
    or_missing,
    process_in_batches,
    process_text,
    text_key,
)
from shelfrank.operators.partitioning import (
    skew_aware_join,
    add_row_number,
    repartition_if_small,
    estimate_task_count,
)
from shelfrank.sources.store import Scratch

BRAND_ATTRIBUTE = "MFG Brand Name"
ROW_KEY = ("id", "brand_no")


def transform_columns(
    frame: DataFrame, transformation: Callable[[Column], Column], columns: Iterable[str]
) -> DataFrame:
    """Replace columns by a function of themselves: a native expression or any kind of UDF."""
    return frame.withColumns(
        {column: transformation(col(column)) for column in columns}
    )


def select_attribute(attributes: DataFrame, name: str, alias: str) -> DataFrame:
    """The rows of one attribute, as product_uid and its value under the alias."""
    return attributes.where(col("name") == name).select(
        "product_uid", col("value").alias(alias)
    )


def select_brands(attributes: DataFrame) -> DataFrame:
    """Every brand row, as product_uid and brand."""
    return select_attribute(attributes, BRAND_ATTRIBUTE, "brand")


def number_attributes(attributes: DataFrame) -> DataFrame:
    """The attribute rows that belong to a product, with attribute_no counting them by name and value."""
    return add_row_number(attributes, "product_uid", ["name", "value"], "attribute_no")


def products(descriptions: DataFrame, attributes: DataFrame) -> DataFrame:
    """Each product's description, once per brand row, with brand_no counting these by brand.

    Numbering and joining happen here, per product, so the far larger table of pairs is shuffled once.
    """
    numbered = add_row_number(
        select_brands(attributes), "product_uid", ["brand"], "brand_no"
    )
    return descriptions.join(numbered, "product_uid", "full")


def process_products(raw_products: DataFrame) -> DataFrame:
    """`products` with description and brand processed."""
    return transform_columns(
        repartition_if_small(raw_products),
        process_in_batches,
        ["product_description", "brand"],
    )


def merge(
    pairs: DataFrame,
    product_rows: DataFrame,
    key: str = "id",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """One row per pair and brand row of its product; a pair without either stays, with nulls."""
    merged = skew_aware_join(
        pairs,
        product_rows,
        ["product_uid"],
        key,
        numbered_by="brand_no",
        keys_from=keys_from,
        use_all_cores=True,
    )
    rest = [column for column in pairs.columns if column != key]
    brand_no = coalesce("brand_no", lit(1)).alias("brand_no")
    return merged.select(key, brand_no, *rest, "product_description", "brand")


def merge_processed(
    pairs: DataFrame,
    processed_products: DataFrame,
    key: str = "id",
    scratch: Scratch | None = None,
) -> DataFrame:
    """`merge` with all four texts processed; those of a product once, however many pairs it has.

    With a `scratch`, every different title and search is processed only once as well. That takes further jobs,
    which pay for a whole table but not for a batch of a stream.
    """
    own_texts = ["search_term", "product_title"]
    if scratch is None:
        merged = transform_columns(
            merge(pairs, processed_products, key), process_text, own_texts
        )
    else:
        merged = merge(
            _process_distinct_texts(pairs, own_texts, key, scratch),
            processed_products,
            key,
            keys_from=pairs,
        )
    return transform_columns(merged, or_missing, ["product_description", "brand"])


def _process_distinct_texts(
    pairs: DataFrame, columns: Sequence[str], key: str, scratch: Scratch
) -> DataFrame:
    """The pairs with some columns processed, by way of a table of each column's different texts."""
    frame = keyed = transform_columns(pairs, text_key, columns)
    for column in columns:
        raw = col(column)
        different = (
            pairs.select(column)
            .dropna()
            .distinct()
            .repartition(estimate_task_count(pairs))
        )
        texts = scratch.keep(
            different.select(
                text_key(raw).alias(column), process_in_batches(raw).alias("processed")
            )
        )
        frame = skew_aware_join(frame, texts, [column], key, keys_from=keyed)
        frame = frame.withColumn(column, or_missing(col("processed"))).drop("processed")
    return frame.select(pairs.columns)


def with_row_counts(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Every pair with `copies`, the number of rows that `merge` would make of it."""
    counts = (
        select_brands(attributes).groupBy("product_uid").agg(count("*").alias("copies"))
    )
    return skew_aware_join(pairs, counts, ["product_uid"], spread_by="id").fillna(
        1, "copies"
    )


def join_descriptions(pairs: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Every pair with its product's description, null if there is none."""
    return skew_aware_join(
        pairs, descriptions, ["product_uid"], spread_by="id", use_all_cores=True
    )


def join_attributes(pairs: DataFrame, numbered: DataFrame) -> DataFrame:
    """One row per pair and `numbered_attributes` row of its product; a pair without any stays."""
    joined = skew_aware_join(
        pairs, numbered, ["product_uid"], spread_by="id", numbered_by="attribute_no"
    )
    return joined.withColumn("attribute_no", coalesce("attribute_no", lit(1)))
