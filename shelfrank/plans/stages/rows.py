"""Stages with one row per product or judgement: merged texts, processed texts and query-product features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfrank.functions.text import or_missing, process_text
from shelfrank.models.examples import LABEL, Examples
from shelfrank.operators import assemble, fields, fuzzy, lexical
from shelfrank.operators.assemble import ROW_KEY
from shelfrank.operators.partitioning import repartition_if_small
from shelfrank.plans.workspace import Workspace
from shelfrank.sources.schemas import ATTRIBUTES, DESCRIPTIONS, JUDGEMENTS
from shelfrank.sources.store import Scratch

CATALOGUE_SOURCES = (DESCRIPTIONS, ATTRIBUTES)
JUDGEMENT_SOURCES = (JUDGEMENTS, *CATALOGUE_SOURCES)


def _load_raw_products(workspace: Workspace) -> DataFrame:
    return assemble.products(
        workspace.source(DESCRIPTIONS), workspace.source(ATTRIBUTES)
    )


def merged_table(workspace: Workspace) -> DataFrame:
    """Join each judgement to its product's raw description, with one output row per brand row."""
    return workspace.stage(
        "merged",
        JUDGEMENT_SOURCES,
        lambda: assemble.merge(
            workspace.source(JUDGEMENTS), _load_raw_products(workspace)
        ),
    )


def products(workspace: Workspace) -> DataFrame:
    """Return the catalogue's processed descriptions and brands, shared by training and scoring."""
    return workspace.stage(
        "processed_products",
        CATALOGUE_SOURCES,
        lambda: assemble.process_products(_load_raw_products(workspace)),
    )


def processed(workspace: Workspace) -> DataFrame:
    """Return the rows of `merged_table` with their four text fields processed."""

    def build() -> DataFrame:
        return assemble.merge_processed(
            workspace.source(JUDGEMENTS), products(workspace), scratch=scratch
        )

    with Scratch(workspace.spark) as scratch:
        return workspace.stage("processed", JUDGEMENT_SOURCES, build)


def text_key_table(workspace: Workspace) -> DataFrame:
    """Return each row's label and text keys, which serve as join keys for per-text data."""

    def build() -> DataFrame:
        return fields.select_text_keys(
            processed(workspace), fields.field_texts(fields.FIELDS), [*ROW_KEY, LABEL]
        )

    return workspace.stage("text_keys", JUDGEMENT_SOURCES, build)


def lexical_table(workspace: Workspace) -> DataFrame:
    """Return each row's label and lexical features, plus the product, query and brand for grouping errors."""
    columns = [
        *ROW_KEY,
        LABEL,
        *lexical.FEATURES,
        "product_uid",
        "search_term",
        "brand",
    ]
    return workspace.stage(
        "lexical",
        JUDGEMENT_SOURCES,
        lambda: lexical.with_features(processed(workspace)).select(columns),
    )


def lexical_examples(workspace: Workspace) -> Examples:
    return Examples.of(lexical_table(workspace), lexical.FEATURES)


def fuzzy_table(workspace: Workspace) -> DataFrame:
    """Return each row's label and edit-similarity features."""
    columns = [*ROW_KEY, LABEL, *fuzzy.FEATURES]
    return workspace.stage(
        "fuzzy",
        JUDGEMENT_SOURCES,
        lambda: fuzzy.with_features(processed(workspace)).select(columns),
    )


def attribute_table(workspace: Workspace) -> DataFrame:
    """Return each product's numbered attribute rows, with the raw name and processed value."""

    def build() -> DataFrame:
        numbered = assemble.number_attributes(workspace.source(ATTRIBUTES))
        return assemble.transform_columns(
            repartition_if_small(numbered), process_text, ["value"]
        )

    return workspace.stage("processed_attributes", [ATTRIBUTES], build)


def attribute_pair_table(workspace: Workspace) -> DataFrame:
    """Return one processed row per judgement-attribute pair, with `lexical.ATTRIBUTE_FEATURES`.

    Attribute-independent features are computed once, before the join fans out the rows.
    """
    judgements = (
        processed(workspace).where(col("brand_no") == 1).drop("brand_no", "brand")
    )
    pairs = assemble.join_attributes(
        lexical.with_pair_features(judgements), attribute_table(workspace)
    )
    return lexical.with_attribute_features(
        assemble.transform_columns(pairs, or_missing, ["value"]), "value"
    )
