"""Small test corpora. All texts, addresses and credentials in these tests are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shelfrank.llm.tables import SCHEMAS

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "block place key row_key finding lane size rows digest measures content task length offset start home "
    "Secrets KEPT host count label node rank fold mention contaminated a.b group position segment hash state original"
).split()
_ARROW_TYPES = {"long": pa.int64(), "string": pa.string()}


def generate_text(seed: object, num_words: int) -> str:
    """Generate random lowercase words, giving a distinct, reproducible text for each seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("ghijklmnopqrstuvwxyzé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text((seed, index), 1)
    return " ".join(words)


def create_documents_df(spark, rows, partitions: int = 3):
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").repartition(
        partitions
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_extra_columns_preserved(result_df, *overwritten: str) -> None:
    """Assert that all conflicting columns are preserved, except those the operator overwrites."""
    rows = [row.asDict() for row in result_df.collect()]
    assert rows and len({name.lower() for name in result_df.columns}) == len(
        result_df.columns
    )
    assert all(
        row[name] == "extra"
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
        if name.lower() not in overwritten
    )


def collect_row_counts(df) -> Counter:
    return Counter(tuple(row) for row in df.collect())


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def write_corpus(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all corpus tables as Parquet. Any table missing from `tables` is written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in map(str.split, ddl.split(","))
            }
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


SAMPLE_QUESTION = generate_text("question", 30)
_SAMPLE_HTML_PAGE = f"<html>{generate_text('page', 300)}</html>"
_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "ONE"),
    (
        6,
        "Ünï cödé wörds\u0085 日本語 😀 İstanbul ΟΔΟΣ. don't  <|endoftext|> é, ×. \x00   ok.\n\n x",
    ),
    (7, generate_text("copy", 120)),
    (8, generate_text("copy", 120)),
    (9, replace_random_words(generate_text("copy", 120), 1, 1)),
    (10, generate_text("repeated row", 100)),
    (10, generate_text("repeated row", 100)),
    (11, generate_text("first of one id", 40)),
    (11, generate_text("second of one id", 40)),
    (None, generate_text("copy", 120)),
    (None, generate_text("no id", 50)),
    (None, None),
    (12, generate_text("very long", 60_000)),
    (13, "z" * 5_000),
    (14, "la la " * 400),
    (
        15,
        f"{generate_text('before', 30)} {SAMPLE_QUESTION} {generate_text('after', 30)}",
    ),
    (
        16,
        f"{generate_text('leak', 30)} Password: 'hunter2hunter2' from kim@mail.example.com {'0123456789abcdef' * 2}",
    ),
    (
        17,
        "\n".join(
            [
                generate_text("line", 9),
                "",
                generate_text("other line", 30),
                generate_text("line", 9),
                " ",
                " ",
                "a|b #$",
            ]
        ),
    ),
    (-(2**63), generate_text("least id", 25)),
    (2**63 - 1, generate_text("greatest id", 25)),
]
EDGE_CASE_CORPUS = {
    "documents": [
        (
            doc_id,
            text,
            None if index % 4 else "en",
            None if index % 3 else "site",
            len(text) if text else None,
        )
        for index, (doc_id, text) in enumerate(_TEXTS)
    ],
    "pages": [
        (1, "https://a.example.com/en/1", _SAMPLE_HTML_PAGE),
        (3, "https://b.example.com/en/1", _SAMPLE_HTML_PAGE),
        (2, None, _SAMPLE_HTML_PAGE),
        (None, "no scheme", _SAMPLE_HTML_PAGE),
        (4, "https://c.example.org/line\r\nbreak", "<p>short</p>"),
        (5, "", "<p>short</p>"),
        (6, "https://d.example.net/fr/", None),
        (7, "https://d.example.net/fr/", ""),
        (8, "https://e.example.com/", "é" * 500),
        (9, "https://e.example.com/", "é" * 500),
        (9, "https://e.example.com/", "é" * 500),
        (10, "https://f.example.com/", "x" * 999),
        (11, "https://f.example.com/", "x" * 999),
        (
            12,
            f"https://g.example.com/{'long/' * 20_000}",
            f"\r\n\r\nWARC/1.1\r\n{generate_text('long page', 50_000)}",
        ),
    ],
    "conversations": [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Why?"),
        (1, 1, "user", "Why?"),
        (1, 1, "assistant", "A tie!  \n"),
        (1, 7, "assistant", generate_text("long answer", 60_000)),
        (2, None, None, None),
        (2, None, "user", "No number."),
        (2, 0, "", "No role."),
        (2, 1, "tool", "\u0085"),
        (2, 2, "agent", " \t\r\n\x0b\x0c"),
        (3, None, "system", "Alone."),
        (4, 5, "user", ""),
        (5, -(2**63), "User", "Far."),
        (5, 2**63 - 1, "agent", "Apart. 😀"),
        (None, 0, "assistant", "No conversation."),
        (None, 2, "user", "Nor here."),
    ],
    "benchmark": [
        (1, SAMPLE_QUESTION),
        (1, SAMPLE_QUESTION),
        (2, None),
        (3, ""),
        (4, "one"),
        (None, generate_text("unnamed", 20)),
    ],
}
