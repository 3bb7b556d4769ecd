"""Tests for the indexed secret scan against a brute-force scan. All credentials are made up for these tests."""

import hashlib
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from shelfrank.llm import jobs
from shelfrank.llm.secret_scan import RULES, SecretRule, scan_secrets, search_secrets
from shelfrank.llm.trigram_index import TrigramIndex, candidates
from shelfrank.llm.trigram_query import MATCH_ALL, Query, build_trigram_query
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    generate_text,
    read_rows,
    create_documents_df,
    collect_row_counts,
    with_conflicting_columns,
)

REFERENCE_RULES = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)
SAMPLES = {
    "😀 ApiKey = 'abcdef' and API_KEY:abcde": ["assign"],
    "token=token=abc": ["assign"],
    "toKen=secret abcdef": ["assign"],
    "token=token :abcdefg": [],
    "toKen=abcdefg ſecret=abcdefg": [],
    f"AKIA{'X' * 16} AKIA{'X' * 15} akia{'x' * 16}": ["access"],
    f"{'a' * 23} {'A' * 30} secret:{'0f' * 12}": ["assign", "hex"],
    "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----": [
        "private_key"
    ],
    f"ghp_{'Z' * 36} xoxb-{'Z' * 12} AIza{'Z' * 35} sk_live_{'Z' * 16}": [
        "github",
        "slack",
        "google",
        "stripe",
    ],
    f"Bearer eyJ{'Z' * 9}.eyJ{'Z' * 9}.{'Z' * 9} at db://me:made-up@example.com": [
        "bearer",
        "jwt",
        "url_password",
    ],
}


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def matches_query(query: Query | bytes, text: str) -> bool:
    if isinstance(query, bytes):
        return query in text.encode().lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


def test_report_matches_full_scan(spark, corpus):
    expected = Counter()
    for doc_id, text in read_rows(corpus, "documents", "doc_id", "text"):
        spans = reference_spans(text)
        formatted_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = Counter(span[0] for span in spans)
        digest = hashlib.sha256(formatted_spans.encode()).hexdigest()
        expected[
            doc_id,
            counts["assign"],
            counts["access"],
            counts["hex"],
            digest,
            formatted_spans,
        ] += 1
    assert collect_row_counts(jobs.secret_report(spark, corpus)) == expected


def test_locates_and_redacts_each_secret_kind(spark, as_if_large):
    scanned_df = scan_secrets(
        with_conflicting_columns(create_documents_df(spark, enumerate(SAMPLES)))
    )
    rows_by_text = {row.text: row for row in scanned_df.collect()}
    assert {
        text: [secret.kind for secret in row.secrets]
        for text, row in rows_by_text.items()
    } == SAMPLES
    for text, row in rows_by_text.items():
        assert set(reference_spans(text)) <= set(map(tuple, row.secrets))
        assert (row.redacted is None) == (not row.secrets)
    assert (
        rows_by_text[f"{'a' * 23} {'A' * 30} secret:{'0f' * 12}"].redacted
        == f"{'a' * 23} {'A' * 30} [SECRET]"
    )
    assert_extra_columns_preserved(scanned_df, "secrets")


def test_stored_index_prunes_candidates_for_new_rule(spark, tmp_path, as_if_large):
    rows = [
        (doc_id, generate_text(doc_id, 50) + " Badge-7781" * (doc_id % 100 == 0))
        for doc_id in range(300)
    ]
    TrigramIndex.build(create_documents_df(spark, rows), tmp_path / "index")
    index = TrigramIndex.open(spark, tmp_path / "index")
    rule = SecretRule("badge", r"Badge-\d{4}")

    def count_candidates(pattern: str) -> int:
        return index.shards.agg(
            F.sum(size(candidates(build_trigram_query(pattern))))
        ).first()[0]

    assert (count_candidates(rule.pattern), count_candidates(r"\d{4}")) == (3, 300)
    assert sorted(
        row.doc_id for row in search_secrets(index, [rule]).collect() if row.secrets
    ) == [0, 100, 200]


def test_only_hex_rule_has_no_required_trigram():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("ABcd", Query(False, (Query(True, (b"abc", b"bcd")),))),
        ("abc.*(def|ghi)", Query(True, (b"abc", Query(False, (b"def", b"ghi"))))),
        ("ab[cd]", Query(False, (b"abc", b"abd"))),
        ("abc|de", MATCH_ALL),
        ("(abc)?x", MATCH_ALL),
        ("[^a]bc", MATCH_ALL),
    ],
)
def test_builds_trigram_queries_for_simple_patterns(pattern, query):
    assert build_trigram_query(pattern) == query


REGEX_STRATEGY = st.recursive(
    st.sampled_from(
        ["a", "ab", "Bca", "é", "[ab]", "[^a]", "[a-c]", ".", r"\b", "(?=a)", "(?!ab)"]
    ),
    lambda inner: st.lists(inner, min_size=2, max_size=5).map("".join)
    | st.builds("(?:{}|{})".format, inner, inner)
    | st.builds("(?i:{})".format, inner)
    | st.builds(
        "({}){}".format, inner, st.sampled_from(["?", "{0,3}", "{1,3}", "{2}", "{4,5}"])
    ),
    max_leaves=8,
)


@settings(max_examples=500, deadline=None)
@given(
    REGEX_STRATEGY,
    st.lists(
        st.sampled_from(["a", "b", "ab", "Bca", "bCA", "é", " "]), max_size=14
    ).map("".join),
)
def test_trigram_query_has_no_false_negatives(pattern, text):
    query = build_trigram_query(pattern)
    assert all(
        matches_query(query, match[0]) for match in re.finditer(pattern, text, re.ASCII)
    )


@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\\n", '\\n" +\n  "'])
@pytest.mark.parametrize(
    "headers", [[], ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0011AABB", ""]]
)
@pytest.mark.parametrize("ending", [["-----END RSA PRIVATE KEY-----"], []])
def test_fully_matches_escaped_encrypted_and_truncated_private_keys(
    line_break, headers, ending
):
    # The key is made up for this test.
    key = line_break.join(
        [
            "-----BEGIN RSA PRIVATE KEY-----",
            *headers,
            *["Made/Up+" * 8] * 3,
            "Qw==",
            *ending,
        ]
    )
    (rule,) = (rule for rule in RULES if rule.kind == "private_key")
    assert rule.spans(f"key: {key} and more, {key}") == [
        (5, 5 + len(key)),
        (16 + len(key), 16 + 2 * len(key)),
    ]
