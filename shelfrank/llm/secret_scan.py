"""Regex-based secret scanning, using a trigram index to prefilter candidate documents."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_join, concat_ws, transform
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from shelfrank.llm.blocks import deserialize_rows
from shelfrank.llm.trigram_index import TrigramIndex, candidates
from shelfrank.llm.trigram_query import build_trigram_query
from shelfrank.sources.store import Scratch

_FINDING_COLUMN_TYPES = {
    "secrets": pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    ),
    "redacted": pa.string(),
}


@dataclass(frozen=True)
class SecretRule:
    """A Python regex matched with `re.ASCII`. A match counts only if `group` has at least `least_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1

    def spans(self, text: str) -> list[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.least_length
        ]


# Assignments to credential-like names, cloud access key IDs and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# A private key match extends to its END line. If that is missing, it covers the header lines, the long base64 runs
# and one final run of any length, whether the lines are wrapped, quoted or escaped.
_COMPLETE_PEM_BODY = r"(?:(?!-----(?:BEGIN|END) )[\s\S])*+-----END [A-Z0-9 ]*+-{0,5}"
_BREAK = r"""(?:[\s"',>]|\\+[nr]|\+(?=\s))*+"""
_BASE64 = r"(?:[A-Za-z0-9+/=]|\\/)"
_TRUNCATED_PEM_BODY = rf"(?:{_BREAK}(?:[A-Za-z-]++: [^\r\n\\]*+|{_BASE64}{{16,}}+))*+(?:{_BREAK}{_BASE64}++)?"
# Documented formats of common tokens and keys.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        rf"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----(?:{_COMPLETE_PEM_BODY}|{_TRUNCATED_PEM_BODY})",
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
)
RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Index the documents and run `search_secrets`. The index is kept for the lifetime of the application."""
    return search_secrets(
        TrigramIndex.build(
            documents, Scratch(documents.sparkSession).new_path("index")
        ),
        rules,
    )


def search_secrets(
    index: TrigramIndex, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Return every indexed row with all its columns, adding or replacing `secrets` and `redacted`.

    `secrets` lists the kind, start and end of each rule's leftmost non-overlapping matches, sorted by start and then
    by rule order. Offsets are in code points, end exclusive. `redacted` is the text with each group of overlapping
    matches replaced by `[SECRET]`, or null if there are no matches. Spark intersects the posting lists, and each rule
    runs only on its candidates. For a rule without required trigrams, every document is a candidate.

    Null and empty texts have no secrets. Each row's result depends only on its full text, so duplicate rows are
    preserved and other columns may hold any values. An empty index returns an empty result.
    """
    column_names = index.schema.names
    passthrough_fields = [
        field
        for field in index.schema
        if field.name.lower() not in _FINDING_COLUMN_TYPES
    ]

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for serialized_rows, candidate_indices in zip(
                batch["rows"], batch["candidates"].to_pylist()
            ):
                rows = deserialize_rows(serialized_rows).rename_columns(column_names)
                findings = _verify_candidates(rows["text"], rules, candidate_indices)
                rows = rows.select([field.name for field in passthrough_fields])
                for (name, data_type), values in zip(
                    _FINDING_COLUMN_TYPES.items(), findings
                ):
                    rows = rows.append_column(name, pa.array(values, data_type))
                yield from rows.to_batches()

    rule_candidates = array(
        *(candidates(build_trigram_query(rule.pattern)) for rule in rules)
    ).cast("array<array<int>>")
    finding_fields = [
        StructField(name, from_arrow_type(data_type))
        for name, data_type in _FINDING_COLUMN_TYPES.items()
    ]
    return index.shards.select("rows", rule_candidates.alias("candidates")).mapInArrow(
        verify_batches, StructType(passthrough_fields + finding_fields)
    )


def format_secret_spans(secrets: Column) -> Column:
    """Format secrets as a comma-separated string of `kind:start:end` entries."""
    parts = transform(
        secrets,
        lambda secret: concat_ws(":", secret["kind"], secret["start"], secret["end"]),
    )
    return array_join(parts, ",")


def _verify_candidates(
    texts: pa.ChunkedArray,
    rules: Sequence[SecretRule],
    candidate_indices: list[list[int]],
) -> tuple[list, list]:
    texts = [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    secrets = [[] for _ in texts]
    for rule, row_indices in zip(rules, candidate_indices):
        for row_index in row_indices:
            secrets[row_index] += [
                (rule.kind, *span) for span in rule.spans(texts[row_index])
            ]
    secrets = [sorted(matches, key=lambda secret: secret[1]) for matches in secrets]
    return secrets, [
        _redact_secrets(text, matches) if matches else None
        for text, matches in zip(texts, secrets)
    ]


def _redact_secrets(text: str, secrets: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for _, start, end in secrets:
        if start >= cursor:
            parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return "[SECRET]".join([*parts, text[cursor:]])
