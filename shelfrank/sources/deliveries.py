"""Parse typed records from CSV files delivered as binary rows, each with its own encoding.

Spark's CSV reader uses one encoding for all paths and cannot distinguish missing fields from empty
ones. Delivered files are therefore parsed directly from the binary column with native expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    decode,
    explode,
    get,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    substring,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from shelfrank.sources.schemas import (
    ATTRIBUTES,
    CSV_FILE_NAMES,
    DESCRIPTIONS,
    JUDGEMENTS,
    SCHEMAS,
)

REASON_WRONG_FIELD_COUNT = "wrong_width"
REASON_INVALID_NUMBER = "bad_number"

REQUIRED_COLUMNS = {
    JUDGEMENTS: ("id", "product_uid", "relevance"),
    DESCRIPTIONS: ("product_uid",),
    ATTRIBUTES: (),
}

_CSV_FIELD_PATTERN = r'(?:"[^"]*+")*+[^,\n]*+'
_RECORD = rf"(?=[^\n]){_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+"
_NUMBER_PATTERNS = {
    LongType(): r"\A[+-]?[0-9]++\z",
    DoubleType(): r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z",
}


def parse_records(deliveries_df: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Parse and validate the files for the given tables, returning one row per CSV record.

    Columns: file_id, dataset, record_no (1-based, excluding the header and empty lines), record, fields,
    and reason (null for valid records).
    """
    text = when(
        col("file_encoding") == "UTF-8", col("file_bytes").cast("string")
    ).otherwise(decode("file_bytes", "ISO-8859-1"))
    records = regexp_extract_all(replace(text, lit("\r\n"), lit("\n")), lit(_RECORD), 0)
    fields = regexp_extract_all(
        concat(lit(","), "record"), lit(f",({_CSV_FIELD_PATTERN})"), 1
    )
    reasons = (
        when(col("dataset") == CSV_FILE_NAMES[table], _get_rejection_reason(table))
        for table in tables
    )
    return (
        deliveries_df.where(
            col("dataset").isin([CSV_FILE_NAMES[table] for table in tables])
        )
        .select("file_id", "dataset", posexplode(records).alias("record_no", "record"))
        .where(col("record_no") > 0)
        # Use explode so the fields are split once instead of being re-evaluated in each downstream condition.
        .select("*", explode(array(fields)).alias("fields"))
        .withColumn("reason", coalesce(*reasons))
    )


def get_valid_records(records_df: DataFrame, table: str) -> DataFrame:
    """Return a table's valid records, cast to its declared schema, along with file_id."""
    columns = (
        _cast_field(position, field).alias(field.name)
        for position, field in enumerate(_fields(table))
    )
    is_valid = (col("dataset") == CSV_FILE_NAMES[table]) & col("reason").isNull()
    return records_df.where(is_valid).select("file_id", *columns)


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the raw records to quarantine, with their source location and rejection reason."""
    return records_df.where(col("reason").isNotNull()).select(
        "file_id", "dataset", "record_no", "reason", "record"
    )


def build_load_report(deliveries_df: DataFrame) -> DataFrame:
    """Return each file's status (loaded or skipped) and its valid and rejected record counts."""
    reason = col("reason")
    conditions = {
        "good_records": reason.isNull(),
        REASON_WRONG_FIELD_COUNT: reason == REASON_WRONG_FIELD_COUNT,
        REASON_INVALID_NUMBER: reason == REASON_INVALID_NUMBER,
    }
    counts_df = (
        parse_records(deliveries_df, list(CSV_FILE_NAMES))
        .groupBy("file_id")
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    status = when(col("dataset").isin(*CSV_FILE_NAMES.values()), "loaded").otherwise(
        "skipped"
    )
    status_df = deliveries_df.select("file_id", "dataset", status.alias("status"))
    return status_df.join(counts_df, "file_id", "left").fillna(0, list(conditions))


def _fields(table: str) -> list[StructField]:
    return StructType.fromDDL(SCHEMAS[table]).fields


def _extract_field(position: int) -> Column:
    raw = get("fields", position)
    unquoted = replace(substring(raw, 2, length(raw) - 2), lit('""'), lit('"'))
    return (
        when(raw.isin("", '""'), None)
        .when(raw.startswith('"'), unquoted)
        .otherwise(raw)
    )


def _cast_field(position: int, field: StructField) -> Column:
    text = _extract_field(position)
    if field.dataType not in _NUMBER_PATTERNS:
        return text
    number = regexp_extract(text, _NUMBER_PATTERNS[field.dataType], 0).try_cast(
        field.dataType
    )
    return (
        when(F.abs(number) < float("inf"), number)
        if field.dataType == DoubleType()
        else number
    )


def _get_rejection_reason(table: str) -> Column:
    fields = _fields(table)
    reason = when(size("fields") != len(fields), REASON_WRONG_FIELD_COUNT)
    for position, field in enumerate(fields):
        if field.dataType in _NUMBER_PATTERNS:
            expects_number = (
                lit(field.name in REQUIRED_COLUMNS[table])
                | _extract_field(position).isNotNull()
            )
            reason = reason.when(
                expects_number & _cast_field(position, field).isNull(),
                REASON_INVALID_NUMBER,
            )
    return reason
