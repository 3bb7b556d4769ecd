"""Write WARC archives with deduplicated payloads, and recover intact records from corrupt archives."""

from __future__ import annotations

import io
import logging
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, length, lit, sha2, struct
from pyspark.sql.pandas.types import from_arrow_schema

from shelfrank.llm.kernels.warc_records import (
    CorruptRange,
    WarcRecord,
    format_digest,
    format_record,
    recover_records,
)
from shelfrank.llm.tables import (
    apply_session_defaults,
    unique_column_name,
    text_or_empty,
)
from shelfrank.llm.task_files import new_folder, open_file, published
from shelfrank.operators.partitioning import skew_aware_join
from shelfrank.sources.store import Scratch

logger = logging.getLogger(__name__)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_BATCH_BYTES = 4 << 20
_ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "gap_reason": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


class RecoveryResult(NamedTuple):
    records: DataFrame
    gaps: DataFrame


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    gzip_level: int | None = 3,
    date: datetime | None = None,
) -> None:
    """Write one WARC record per row of `pages` (page_id, url, html) to a new directory, one file per task.

    The payload is the UTF-8 encoded html, or empty if html is null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: rows with the largest page_id become responses, and the rest become revisits
    that refer to them. A null page_id sorts lowest. The header field for a null page_id or url is omitted, and spaces
    and control characters in URLs are percent-encoded. Page and URL lengths are unlimited. Duplicate rows produce
    duplicate records. Other columns are ignored. Empty input produces no files.
    """
    output_dir = new_folder(pages.sparkSession, output_dir)
    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    extension = "warc" if gzip_level is None else "warc.gz"

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        if first_row := next(rows, None):
            file_path = (
                f"{output_dir}/part-{TaskContext.get().partitionId():08d}.{extension}"
            )
            with published(file_path) as stream:
                for page in chain([first_row], rows):
                    stream.write(
                        format_record(
                            *_build_page_record(warc_date, **page), gzip_level
                        )
                    )
            yield pa.record_batch({"file": [file_path]})

    payload = text_or_empty("html").cast("binary")
    payloads = apply_session_defaults(pages).select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    with Scratch(pages.sparkSession, frees_shuffles=True) as scratch:
        digests = scratch.keep(
            payloads.select("digest", "page_id", length("payload").alias("size"))
        )
        groups = digests.where(col("size") >= min_revisit_bytes).groupBy("digest")
        groups = groups.agg(
            F.max("page_id").alias("original_id"), count("*").alias("copies")
        )
        originals = scratch.keep(groups.where(col("copies") > 1).drop("copies"))
        joined = skew_aware_join(
            payloads, originals, ["digest"], "page_id", keys_from=digests
        ).drop("digest")
        scratch.keep(joined.mapInArrow(write_partition, "file string"))


def scan_archives(spark: SparkSession, path: str) -> DataFrame:
    """Scan the archives at or under `path`, returning one row per valid record or gap (corrupt byte range).

    Archives may be uncompressed, or have gzip members with any number of records of any size. Every row is located by
    `file`, `start` and `end`. Beyond those, a gap has only a `gap_reason`. A record has record_type, record_id, url,
    page_id, refers_to_record, its header `fields` keyed by lowercase name, and `payload`, its content block without
    any HTTP headers. Each file is streamed by a single task, because a record nested in another's payload is
    indistinguishable from a top-level record.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
        .select("path")
    )

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            yield from _scan_file(file_path)

    entries = files.repartitionByRange(max(1, files.count()), "path").mapInArrow(
        scan_partition, from_arrow_schema(_ENTRY_SCHEMA)
    )
    fields = col("fields")
    return entries.withColumns(
        {
            "record_type": fields["warc-type"],
            "record_id": fields["warc-record-id"],
            "url": fields["warc-target-uri"],
            "page_id": fields["page-id"].try_cast("long"),
            "refers_to_record": fields["warc-refers-to"],
        }
    )


def recover_archives(
    spark: SparkSession, path: str, quarantine_dir: str | None = None
) -> RecoveryResult:
    """Return the records and gaps from `scan_archives` as separate DataFrames, reading the archives only once."""
    return quarantine_gaps(scan_archives(spark, path), quarantine_dir)


def quarantine_gaps(
    entries: DataFrame, quarantine_dir: str | None = None
) -> RecoveryResult:
    """Split gaps from records, log their count and size, and optionally write them to a new `quarantine_dir`."""
    entries = Scratch(entries.sparkSession).keep(entries)
    is_gap = isnotnull("gap_reason")
    gaps = entries.where(is_gap).select(
        "file", "start", "end", col("gap_reason").alias("reason")
    )
    num_gaps, gap_bytes = gaps.agg(count("*"), F.sum(col("end") - col("start"))).first()
    if num_gaps:
        logger.warning("quarantined %d bytes in %d gaps", gap_bytes, num_gaps)
    if quarantine_dir:
        gaps.write.parquet(str(quarantine_dir))
    return RecoveryResult(entries.where(~is_gap).drop("gap_reason"), gaps)


def resolve_revisits(
    records: DataFrame, columns: Iterable[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `columns` from the response it references, and add that response's page_id as `refers_to`.

    These values are null if the response is missing. All other columns are preserved regardless of name. Empty input
    produces empty output.
    """
    columns, is_revisit = list(columns), col("record_type") == "revisit"
    responses = (
        records.where(col("record_type") == "response")
        .groupBy(col("record_id").alias("refers_to_record"))
        .agg(F.max(struct("page_id", *columns)).alias("original"))
    )
    nested_revisits = records.where(is_revisit).select(
        "refers_to_record", "start", struct("*").alias("record")
    )
    original_col = unique_column_name(records, "original")
    revisits = skew_aware_join(
        nested_revisits, responses, ["refers_to_record"], "start"
    )
    revisits = revisits.select("record.*", col("original").alias(original_col))
    resolved = {name: col(original_col)[name] for name in columns} | {
        "refers_to": col(original_col)["page_id"]
    }
    non_revisits = records.where(~is_revisit).withColumn(
        "refers_to", lit(None).cast("long")
    )
    return revisits.withColumns(resolved).drop(original_col).union(non_revisits)


def _make_record_id(record_type: str, page_id: int | None, digest: str) -> str:
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_type}:{page_id}:{digest}').urn}>"
    )


def _build_page_record(
    warc_date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
) -> tuple[dict[str, object], bytes]:
    is_revisit = original_id not in (None, page_id)
    digest = format_digest(payload)
    record_type = "revisit" if is_revisit else "response"
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _make_record_id(record_type, page_id, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url
        and _UNSAFE_URL_CHARS.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id("response", original_id, digest),
        }
    return fields, _HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + (
        b"" if is_revisit else payload
    )


def _extract_payload(record: WarcRecord) -> bytes:
    is_http = record.fields.get("content-type", "").startswith("application/http")
    header_end = is_http and _HTTP_HEADER_END.search(record.block)
    return record.block[header_end.end() :] if header_end else record.block


def _scan_file(file_path: str) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    with open_file(file_path) as source:
        for entry in recover_records(
            io.BufferedReader(source, _BATCH_BYTES), source.size()
        ):
            row = {"file": file_path, "start": entry.start, "end": entry.end}
            if isinstance(entry, CorruptRange):
                row["gap_reason"] = entry.reason
            else:
                row |= {
                    "fields": list(entry.fields.items()),
                    "payload": _extract_payload(entry),
                }
            rows.append(row)
            buffered_bytes += entry.end - entry.start + len(row.get("payload", b""))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
