"""Synthetic test data for a small hardware shop, including deliberately malformed text and files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from shelfrank.sources import schemas

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}


def create_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    columns = (column.split() for column in schemas.SCHEMAS[table_name].split(", "))
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in columns)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every source table to `data_dir` as Parquet. Tables not provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in schemas.SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def timestamp_at(minutes: float) -> datetime:
    return datetime(2025, 3, 3, tzinfo=UTC) + timedelta(minutes=minutes)


BRAND_ATTRIBUTE = "MFG Brand Name"
MAX_INT64 = 2**63 - 1

_CSV_HEADER = "id,product_uid,product_title,search_term,relevance"
_TITLES = {
    1: "Steel Hinges, 3 inches-wide (2-Pack)",
    2: "Crème 10 sq ft Café Tile\u00a0防水 😀",
    3: None,
    4: "",
    5: "aaaa inside racks 5 volts",
    6: "Batteries &amp; trays " * 8,
    -7: "İstanbul \u212aettle 2 . 5 gallons",
    MAX_INT64: "steel rack",
}
_SEARCH_TERMS = (
    "steel hinge",
    "STEEL  Hinges ",
    None,
    "",
    " \t\u0085",
    "null",
    "in in x",
    "aa",
    "?!",
    "crème tile 😀",
    "steal hingez batteriez",
    "Batteries &amp; trays " * 7,
    "the rack of the tray",
)


def _build_judgements() -> list[tuple]:
    pairs = [
        (product_uid, search_term)
        for product_uid in _TITLES
        for search_term in _SEARCH_TERMS
    ]
    pairs += [(1, search_term) for search_term in _SEARCH_TERMS] * 3
    rows = [
        (
            index * 7 - 20,
            product_uid,
            _TITLES[product_uid],
            search_term,
            round(1 + index * 5 % 7 / 3, 2),
        )
        for index, (product_uid, search_term) in enumerate(pairs)
    ]
    return [*rows, (MAX_INT64, 1, "Steel hinge", "steel hinge", 2.5)]


def _build_saved_vectors() -> list[tuple]:
    rng = np.random.default_rng(0)
    words = "steel hing hinges rack tile trai batteri null volt. 3in. wide the of x aa unused".split()
    vectors = {
        word: (rng.normal(size=100) * rng.uniform(0.1, 9)).tolist() for word in words
    }
    return [
        *vectors.items(),
        ("in", [0.0] * 100),
        ("pack", vectors["rack"]),
        ("", vectors["tile"]),
    ]


_SEARCH_RESULT_ROWS = [
    (1, 10, timestamp_at(0), "steel hinge", 1, _TITLES[1]),
    (2, 10, timestamp_at(59.99), "steel hinge", 2, _TITLES[2]),
    (3, 10, timestamp_at(60), "steel hinge", 1, "Steel hinge"),
    (4, 11, None, "rack", 5, _TITLES[5]),
    (5, 12, timestamp_at(200), None, None, None),
    (6, 13, timestamp_at(300), "", 99, "unknown product"),
    (7, 14, timestamp_at(-30), "Steel Hinges", 6, _TITLES[6]),
    (8, 15, timestamp_at(20), "the of", 4, ""),
    *(
        (
            20 + product_uid,
            16,
            timestamp_at(25),
            "steel racks tray",
            product_uid,
            "steel tray",
        )
        for product_uid in range(1, 9)
    ),
]
_DESCRIPTION_UPDATE_ROWS = [
    (5, 1, timestamp_at(10), False, "New steel hinge, 4 in."),
    (4, 1, timestamp_at(20), True, "text on a deletion"),
    (3, 1, timestamp_at(30), False, "steel hinges are back"),
    (6, 2, timestamp_at(10), False, "loses the tie"),
    (7, 2, timestamp_at(10), True, None),
    (8, 50, timestamp_at(5), True, None),
    (9, 51, timestamp_at(5), False, None),
    (10, MAX_INT64, timestamp_at(5), False, "A first description of a rack"),
    (11, 5, timestamp_at(40), True, None),
    (12, 5, timestamp_at(1), False, "arrives after the deletion"),
]

EDGE_CASE_TABLES = {
    schemas.JUDGEMENTS: _build_judgements(),
    schemas.DESCRIPTIONS: [
        (
            1,
            "Steel hinge<br/>for racks &amp;nbsp; trays. STEEL HINGE, size 12.5 [note] it's 10'' 3 hrs\r left",
        ),
        (
            2,
            "A <b>café</b> tile\u2028of 200 square feet.\x1cSteel+rack 90°; size 10x 6&#39; 's\\b [']+ Bob's's",
        ),
        (3, None),
        (4, " \u00a0\n"),
        (
            5,
            "The rack of the trays holds batteries. " * 900 + "Last words: steel hinge",
        ),
        (6, ""),
        (-7, "yyy sayyed controlling generalizations ay ays"),
        *((product_uid, "A steel tray") for product_uid in range(100, 113)),
        (8, "a STEEL tray"),
    ],
    schemas.ATTRIBUTES: [
        (1, BRAND_ATTRIBUTE, "Ironvale Works"),
        (1, BRAND_ATTRIBUTE, "Ironvale Works"),
        (1, BRAND_ATTRIBUTE, None),
        (1, BRAND_ATTRIBUTE, "IRONVALE-WORKS"),
        (1, "Material", "Steel"),
        (1, None, "no name"),
        (2, BRAND_ATTRIBUTE, "😀"),
        (2, BRAND_ATTRIBUTE, "Ａ"),
        (2, "mfg brand name", "wrong case"),
        (3, BRAND_ATTRIBUTE + " ", "trailing space"),
        (4, BRAND_ATTRIBUTE, ""),
        (5, BRAND_ATTRIBUTE, "Ironvale Work"),
        (5, "Size", "10 inside 1 . 2 . 3"),
        (5, "Size", None),
        (77, BRAND_ATTRIBUTE, "Ironvale Wor"),
        (None, BRAND_ATTRIBUTE, "Steelyard"),
        (None, None, None),
        (None, None, None),
    ],
    schemas.DELIVERIES: [
        (
            1,
            "train",
            None,
            b'id,product_uid,product_title,search_term,relevance\r\n1,7,"Caf\xe9, 3"" wide",tile\\,2.67\r\n\r\n'
            b'2,7,"two\r\nlines","",3\r\n2,7,"two\nlines",,3\n3,7,short,1\n4,7,a,b,1,long\n,7,a,b,1\n'
            b'9223372036854775808,7,a,b,1\n5, 7,a,b,1\n6,7,a,b,NaN\n7,7.0,a,b,1\n8,7,a,b,"2,5"\n""\n \n'
            b'"9\n",7,a,b,1\n-9223372036854775808,8,"""", x ,1',
        ),
        (
            2,
            "train",
            "UTF-8",
            f'\n{_CSV_HEADER}\n1,7,"Café, 3"" wide",tile\\,2.67\n'.encode(),
        ),
        (3, "train", "UTF-8", _CSV_HEADER.encode()),
        (
            4,
            "product_descriptions",
            "ISO-8859-1",
            b'product_uid,product_description\n7,next\x85line\n7,"'
            + b'x"",\n' * 20_000
            + b'"\n,lost\n',
        ),
        (
            5,
            "attributes",
            "UTF-8",
            f"product_uid,name,value\n7,{BRAND_ATTRIBUTE},n/a\n7,{BRAND_ATTRIBUTE},\n,,\n,{BRAND_ATTRIBUTE},防水\n#REF,a,b\n".encode(),
        ),
        (6, "Train", None, b"id\n1\n"),
    ],
    schemas.SEARCH_RESULTS: _SEARCH_RESULT_ROWS + _SEARCH_RESULT_ROWS[:5],
    schemas.DESCRIPTION_UPDATES: _DESCRIPTION_UPDATE_ROWS
    + _DESCRIPTION_UPDATE_ROWS[:2],
    schemas.SAVED_VECTORS: _build_saved_vectors(),
    schemas.STOP_WORDS: [("the",), ("of",), ("in",), ("for",), ("it's",)],
    schemas.SPELLING_FIXES: [
        ("steal hingez batteriez", "aa"),
        ("aa", "Steel Hinges"),
        ("null", "null"),
    ],
}
