"""Jobs that incrementally update stored tables when descriptions change.

Each table is tied to the sources it was initialized from. When the change feed grows, only its new files are
read, and only unapplied changes are merged into the table as its next batch.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from shelfrank.models.examples import LABEL
from shelfrank.operators import assemble, changes, lexical
from shelfrank.operators.assemble import ROW_KEY
from shelfrank.operators.partitioning import skew_aware_join
from shelfrank.plans.stages import rows
from shelfrank.plans.workspace import Workspace
from shelfrank.sources.incremental import IncrementalTable
from shelfrank.sources.schemas import (
    ATTRIBUTES,
    DESCRIPTIONS,
    JUDGEMENTS,
    DESCRIPTION_UPDATES,
)
from shelfrank.sources.store import Scratch


def upsert_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes into the description table and return its active rows."""
    workspace = Workspace.open(spark, data_dir)
    table_dir = workspace.folder("current_descriptions", [DESCRIPTIONS])
    table = IncrementalTable(
        spark, table_dir, ["product_uid"], changes.deciding_updates
    )
    table.create(lambda: changes.as_baseline_changes(workspace.source(DESCRIPTIONS)))
    table.follow(
        workspace.dataset[DESCRIPTION_UPDATES],
        lambda new_changes: changes.get_unapplied_updates(new_changes, table.read()),
    )
    return changes.get_active_rows(table.read())


def refresh_lexical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the stored lexical features, recomputing only rows whose product description changed."""
    workspace = Workspace.open(spark, data_dir)
    columns = [*ROW_KEY, LABEL, *lexical.FEATURES, *changes.CHANGE_ORDER_COLUMNS]

    def recompute_features(new_changes: DataFrame) -> DataFrame:
        updates = scratch.keep(changes.get_unapplied_updates(new_changes, table.read()))
        changed_products = updates.select("product_uid", *changes.CHANGE_ORDER_COLUMNS)
        judgements = skew_aware_join(
            workspace.source(JUDGEMENTS),
            changed_products,
            ["product_uid"],
            "id",
            "inner",
        )
        attributes = skew_aware_join(
            workspace.source(ATTRIBUTES),
            changed_products,
            ["product_uid"],
            "value",
            "left_semi",
        )
        descriptions = changes.get_active_rows(updates).select(
            "product_uid", "product_description"
        )
        products = scratch.keep(
            assemble.process_products(assemble.products(descriptions, attributes))
        )
        return lexical.with_features(
            assemble.merge_processed(scratch.keep(judgements), products)
        ).select(columns)

    deduplicate = partial(
        changes.latest, keys=ROW_KEY, order=changes.CHANGE_ORDER_COLUMNS
    )
    table = IncrementalTable(
        spark,
        workspace.folder("current_lexical", rows.JUDGEMENT_SOURCES),
        ROW_KEY,
        deduplicate,
    )
    table.create(
        lambda: changes.as_baseline_changes(rows.lexical_table(workspace)).select(
            columns
        )
    )
    with Scratch(spark) as scratch:
        table.follow(workspace.dataset[DESCRIPTION_UPDATES], recompute_features)
    return (
        table.read()
        .withColumn("refreshed", isnotnull("update_id"))
        .drop(*changes.CHANGE_ORDER_COLUMNS)
    )
