"""Test WARC round trips, revisit records, and recovery from synthetic corruption."""

import gzip
import hashlib
import io
import logging
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import jobs, warc
from shelfrank.llm.definitions import definition
from shelfrank.llm.kernels import warc_records
from shelfrank.llm.kernels.warc_records import (
    CorruptRange,
    WarcRecord,
    format_record,
    recover_records,
)
from shelfrank.llm.tables import open_table
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_CORPUS,
    assert_extra_columns_preserved,
    generate_text,
    read_rows,
    run_sql,
    collect_row_counts,
    with_conflicting_columns,
)


def record(record_id: int, gzip_level: int | None, block: bytes | None = None) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{record_id}>",
        "WARC-Date": "2020-01-01T00:00:00Z",
    }
    return format_record(
        fields,
        generate_text(record_id, 40).encode() if block is None else block,
        gzip_level,
    )


def read(content: bytes) -> list[WarcRecord | CorruptRange]:
    return list(recover_records(io.BytesIO(content), len(content)))


def test_report_matches_sql_definition_and_reference_implementation(spark, corpus):
    report = jobs.archive_pages(spark, corpus)
    expected = Counter()
    assert_same_rows(report.toArrow(), run_sql(corpus, definition("archived_pages")))
    pages = [
        (page_id, (html or "").encode())
        for page_id, html in read_rows(corpus, "pages", "page_id", "html")
    ]
    for page_id, payload in pages:
        canonical_id = max(
            (
                other_id
                for other_id, other_payload in pages
                if other_payload == payload and other_id is not None
            ),
            default=None,
        )
        type_and_reference = (
            ("revisit", canonical_id)
            if len(payload) >= 1000 and canonical_id != page_id
            else ("response", None)
        )
        expected[
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
        ] += 1
    assert collect_row_counts(report) == expected


@pytest.mark.parametrize("level", [None, 3])
def test_payloads_round_trip_including_revisits(
    spark, awkward, tmp_path, as_if_large, level
):
    archive_dir = tmp_path / "with blank and 100%"
    warc.write_archives(
        with_conflicting_columns(open_table(spark, awkward, "pages")),
        archive_dir,
        gzip_level=level,
    )
    records, corrupt_ranges = warc.recover_archives(spark, archive_dir)
    expected = [
        (page_id, (html or "").encode())
        for page_id, _, html in EDGE_CASE_CORPUS["pages"]
    ]
    assert sorted(
        collect_row_counts(
            warc.resolve_revisits(records).select("page_id", "payload")
        ).elements(),
        key=str,
    ) == sorted(expected, key=str)
    assert corrupt_ranges.isEmpty()
    assert_extra_columns_preserved(
        warc.resolve_revisits(with_conflicting_columns(records.drop("start")))
    )
    assert (
        records.where("page_id = 4").first().url
        == "https://c.example.org/line%0D%0Abreak"
    )
    assert {
        row.payload for row in records.where("record_type = 'revisit'").collect()
    } == {b""}
    with pytest.raises(FileExistsError):
        warc.write_archives(open_table(spark, awkward, "pages"), archive_dir)


def test_corrupt_response_is_quarantined_and_its_revisit_has_null_payload(
    spark, tmp_path, caplog
):
    pages = [
        (page_id, "https://example.com/", generate_text(max(page_id, 1), 300))
        for page_id in range(4)
    ]
    pages_df = spark.createDataFrame(
        pages, "page_id long, url string, html string"
    ).coalesce(1)
    warc.write_archives(pages_df, tmp_path / "archives")
    target_record = (
        warc.scan_archives(spark, tmp_path / "archives").where("page_id = 1").first()
    )
    archive_path = tmp_path / "archives" / Path(target_record.file).name
    content = bytearray(archive_path.read_bytes())
    assert gzip.decompress(content).count(b"WARC/1.1\r\n") == 4
    content[target_record.start + 100] ^= 0xFF
    archive_path.write_bytes(content)

    with caplog.at_level(logging.WARNING):
        records, _ = warc.recover_archives(
            spark, tmp_path / "archives", tmp_path / "quarantine"
        )
    quarantined = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert [(row.start, row.end) for row in quarantined] == [
        (target_record.start, target_record.end)
    ]
    assert (
        f"quarantined {target_record.end - target_record.start} bytes in 1 gaps"
        in caplog.text
    )
    payloads = dict(
        warc.resolve_revisits(records).select("page_id", "payload").collect()
    )
    assert payloads == {0: None, 2: pages[2][2].encode(), 3: pages[3][2].encode()}


@settings(max_examples=300, deadline=None)
@given(
    st.sampled_from([None, 6]),
    st.floats(0, 1),
    st.integers(0, 700),
    st.binary(max_size=40),
)
def test_recovery_returns_all_intact_records_and_covers_every_byte(
    level, relative_offset, deleted_length, inserted
):
    encoded_records = [record(record_id, level) for record_id in range(6)]
    original = b"".join(encoded_records)
    start = int(relative_offset * len(original))
    content = original[:start] + inserted + original[start + deleted_length :]
    recovered = read(content)

    assert [0, *(item.end for item in recovered)] == [
        *(item.start for item in recovered),
        len(content),
    ]
    blocks = [item.block for item in recovered if isinstance(item, WarcRecord)]
    assert all(
        generate_text(record_id, 40).encode() in blocks
        for record_id, data in enumerate(encoded_records)
        if data in content
    )


@pytest.mark.parametrize(
    ("damage", "reason"),
    [
        (lambda data: data.replace(b"WARC/1.1", b"WARC/x.y"), "no version line"),
        (lambda data: data.replace(b"WARC-Date:", b"WARC Date"), "malformed header"),
        (
            lambda data: data.replace(b"WARC-Date:", b"Other-Date:"),
            "missing mandatory field",
        ),
        (
            lambda data: data.replace(b"Content-Length: 5", b"Content-Length: 9"),
            "wrong content length",
        ),
        (
            lambda data: data.replace(b"Content-Length: 5", b"Content-Length: 99999"),
            "truncated record",
        ),
        (lambda data: data.replace(b"hello", b"jello"), "wrong block digest"),
        (lambda data: data[:25], "malformed header"),
        (
            lambda data: gzip.compress(data, 0).replace(b"hello", b"jello"),
            "corrupt gzip member",
        ),
        (lambda data: gzip.compress(b"no record"), "no version line"),
        (lambda data: gzip.compress(b"\0" * (2 << 20)), "no version line"),
        (lambda data: b"\0" * 20_000, "no version line"),
    ],
)
def test_validation_failure_reports_corrupt_range_and_reason(damage, reason):
    intact = record(0, 6)
    corrupted = damage(record(1, None, b"hello"))
    first, corrupt_range, last = read(intact + corrupted + record(2, None))
    assert corrupt_range == CorruptRange(
        len(intact), len(intact) + len(corrupted), reason
    )
    assert [item.fields["warc-record-id"] for item in (first, last)] == [
        "<urn:test:0>",
        "<urn:test:2>",
    ]


def test_nested_records_stay_in_payload_and_gzip_member_can_hold_multiple_records():
    nested = record(1, None) + record(2, 6)
    assert [item.block for item in read(record(0, None, nested))] == [nested]
    assert [
        type(item)
        for item in read(gzip.compress(record(1, None) + b"?" + record(2, None)))
    ] == [
        WarcRecord,
        CorruptRange,
        WarcRecord,
    ]


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("cut", [0, 10, 30_000])
def test_recovers_records_before_truncation_in_large_gzip_member(
    monkeypatch, level, cut
):
    monkeypatch.setattr(warc_records, "_SEGMENT_BYTES", 20_000)
    member = gzip.compress(
        b"".join(record(record_id, None) for record_id in range(1_000)), level
    )
    recovered = read(member[: len(member) - cut] + record(1_000, 6))
    *member_blocks, last_block = [
        item.block for item in recovered if isinstance(item, WarcRecord)
    ]
    assert [*member_blocks, last_block] == [
        generate_text(record_id, 40).encode()
        for record_id in (*range(len(member_blocks)), 1_000)
    ]
    assert len(member_blocks) >= 1_000 * (1 - cut / len(member)) - (5 if cut else 0)
    assert sum(isinstance(item, CorruptRange) for item in recovered) == bool(cut)


def test_reads_headers_and_blocks_larger_than_buffers(monkeypatch):
    monkeypatch.setattr(warc_records, "_SEGMENT_BYTES", 20_000)
    block = generate_text("block", 100_000).encode()
    content = record(0, None, block).replace(
        b"WARC-Date", b"Note: " + b"x" * (3 << 20) + b"\r\nWARC-Date"
    )
    assert [
        (len(item.fields["note"]), item.block) for item in read(gzip.compress(content))
    ] == [(3 << 20, block)]
