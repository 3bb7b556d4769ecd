"""Vector arithmetic on array columns."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    from_json,
    lit,
    sqrt,
    transform,
    try_divide,
    zip_with,
)

from shelfrank.functions.binding import let


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal from a single JSON string, avoiding one JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def fill_null_vector(vector: Column, size: int, element_type: str = "double") -> Column:
    """Replace a null vector with a zero vector of length `size`."""
    return coalesce(vector, array_repeat(lit(0).cast(element_type), size))


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays of equal length."""
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def scale_vector(vector: Column, factor: Column) -> Column:
    return let(factor, lambda scale: transform(vector, lambda x: x * scale))


def l2_normalize(vector: Column) -> Column:
    """Scale a vector to unit L2 norm in double precision. A zero vector stays zero."""
    as_double = vector.cast("array<double>")
    return scale_vector(
        as_double, coalesce(try_divide(lit(1), sqrt(dot(as_double, as_double))), lit(0))
    )
