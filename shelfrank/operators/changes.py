"""Change data capture (CDC): derive each product's current state from a feed of description changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

# Sort key that orders a product's changes from oldest to latest.
CHANGE_ORDER_COLUMNS = ("changed_at", "update_id")


def latest(frame: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by `order` (nulls first). Partial aggregation reduces hot keys before the shuffle."""
    non_key_columns = [column for column in frame.columns if column not in keys]
    latest_df = frame.groupBy(*keys).agg(
        max_by(struct(*non_key_columns), struct(*order)).alias("newest")
    )
    return latest_df.select(*keys, "newest.*").select(*frame.columns)


def deciding_updates(updates: DataFrame) -> DataFrame:
    """Return the latest change for each product, breaking ties by highest update_id.

    Deletes are kept as tombstones so that a late-arriving older change cannot restore a deleted product.
    """
    return latest(updates, ["product_uid"], CHANGE_ORDER_COLUMNS)


def get_unapplied_updates(updates: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return each product's latest update unless its update_id is already in the state table."""
    applied_ids_df = state_df.select("update_id").dropna().distinct()
    return deciding_updates(updates).join(applied_ids_df, "update_id", "left_anti")


def as_baseline_changes(descriptions_df: DataFrame) -> DataFrame:
    """Convert catalogue rows to baseline change records that sort before any real change."""
    return descriptions_df.withColumns(
        {
            "update_id": lit(None).cast("long"),
            "changed_at": lit(None).cast("timestamp"),
            "is_deleted": lit(False),
        }
    )


def get_active_rows(state_df: DataFrame) -> DataFrame:
    """Return the products whose latest change is not a delete."""
    return state_df.where(~col("is_deleted")).drop("is_deleted")
