"""Helpers for rendering Markdown reports and building small DataFrames of job metrics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark can read it without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def to_markdown_table(df: DataFrame, max_rows: int = 100) -> str:
    """Render the first `max_rows` rows as a Markdown table, formatting floats to four decimal places."""
    rows = [df.columns, ["---"] * len(df.columns), *df.take(max_rows)]
    return "".join(f"| {' | '.join(map(_format_cell, row))} |\n" for row in rows)


def _format_cell(value: object) -> str:
    if value is None:
        return ""
    if isinstance(value, float):
        return f"{value:.4f}"
    if isinstance(value, list):
        return f"[{', '.join(map(_format_cell, value))}]"
    return "<br>".join(str(value).replace("|", "\\|").splitlines())
