"""Convert numeric, array and ML vector columns to a common representation."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, when
from pyspark.sql.types import ArrayType


def as_double_array(dataset: DataFrame, col_name: str) -> Column:
    """Convert a numeric, array or ML vector column to an array of doubles. A null array or vector stays null."""
    column = col(col_name)
    data_type = dataset.select(col_name).schema[0].dataType
    if isinstance(data_type, VectorUDT):
        return when(column.isNotNull(), vector_to_array(column))
    return (column if isinstance(data_type, ArrayType) else array(column)).cast(
        "array<double>"
    )
