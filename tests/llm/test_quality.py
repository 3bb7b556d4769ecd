"""Tests for the quality rules against a pure-Python reference implementation."""

import re
from collections import Counter, defaultdict
from functools import cache

import regex

from shelfrank.llm import jobs
from shelfrank.llm.quality import QualityRules, evaluate_quality
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    generate_text,
    read_rows,
    collect_row_counts,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def normalised(line: str) -> str:
    return regex.sub(r"\p{N}+", "0", regex.sub(r"[^\p{L}\p{N}]", "", line)).lower()


def compute_quality_metrics(text: str) -> tuple[int, ...]:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_report(
    rows: list[tuple], rules: QualityRules = QualityRules()
) -> Counter:
    texts_by_line = defaultdict(set)
    texts_by_host = defaultdict(set)
    report = Counter()
    for _, text, host in rows:
        for line in filter(None, map(normalised, (text or "").split("\n"))):
            texts_by_line[host, line].add(text)
            texts_by_host[host].add(text)
    thresholds = {
        host: max(rules.few_documents, rules.max_share * len(texts))
        for host, texts in texts_by_host.items()
    }

    def get_boilerplate_lengths(
        text: str, host: str | None, inverted_index: dict
    ) -> list[int]:
        threshold = min(rules.max_documents, thresholds.get(host, 0))
        return [
            len(line) + 1
            for line in text.split("\n")
            if len(inverted_index.get((host, normalised(line)), ())) > threshold
        ]

    @cache
    def has_enough_original_content(text: str, host: str | None) -> bool:
        return len(text) - sum(
            get_boilerplate_lengths(text, host, texts_by_line)
        ) >= rules.own_share * len(text)

    eligible_texts_by_line = {
        key: [text for text in texts if has_enough_original_content(text, key[0])]
        for key, texts in texts_by_line.items()
    }
    for doc_id, text, host in rows:
        text = text or ""
        removed_lengths = get_boilerplate_lengths(text, host, eligible_texts_by_line)
        metrics = compute_quality_metrics(text)
        failed = metrics[0] < 20 or 100 * metrics[4] > 30 * metrics[0]
        is_kept = not failed and len(text) - sum(
            removed_lengths
        ) >= rules.min_share_left * len(text)
        report[doc_id, *metrics, failed, is_kept, len(removed_lengths)] += 1
    return report


def test_report_matches_reference(spark, corpus):
    expected = reference_report(
        read_rows(corpus, "documents", "doc_id", "text", "source")
    )
    assert collect_row_counts(jobs.quality_report(spark, corpus)) == expected


def test_report_matches_reference_when_lines_are_removed(spark, medium, as_if_large):
    expected = reference_report(
        read_rows(medium, "documents", "doc_id", "text", "source")
    )
    assert any(row[-1] for row in expected)
    assert collect_row_counts(jobs.quality_report(spark, medium)) == expected


def test_boilerplate_detection_counts_distinct_texts_per_host(spark, as_if_large):
    footer = generate_text("footer", 60)
    duplicate_text = generate_text("copied", 40)
    rows = [
        (
            n,
            f"Page {n} of 9!\n{generate_text(n, 40)}\n---\n{footer.upper() if n % 2 else footer}",
            "a",
        )
        for n in range(8)
    ]
    rows += [
        (8, f"{footer}\nnothing else", "a"),
        (9, f"{footer}\n{generate_text(9, 40)}", "b"),
    ]
    rows += [(10 + n, duplicate_text, "a") for n in range(8)] + [
        (20 + n, f"menu\n{generate_text(n, 40)}", None) for n in range(6)
    ]
    rows += [(30, "\n".join([generate_text(30, 60), *["said again"] * 4]), "a")]
    documents_df = spark.createDataFrame(
        rows + rows[:1], "doc_id long, text string, site string"
    )
    evaluated_df = evaluate_quality(with_conflicting_columns(documents_df), host="site")
    actual = {row.doc_id: (row.clean_text, row.kept) for row in evaluated_df.collect()}

    assert all(actual[n] == (f"{generate_text(n, 40)}\n---", True) for n in range(8))
    assert actual[8] == ("nothing else", False)
    assert all(
        actual[doc_id] == (text, True)
        for doc_id, text, _ in rows
        if doc_id in (9, 10, 17, 30)
    )
    assert actual[20] == (generate_text(0, 40), True)
    assert evaluated_df.count() == len(rows) + 1
    assert_extra_columns_preserved(evaluated_df, "kept")


def test_filtering_on_kept_does_not_recompute_metrics(spark, as_if_large):
    rows = [
        (
            doc_id,
            f"menu\n{generate_text(doc_id, 40)}",
            "a" if doc_id < 8 else str(doc_id),
        )
        for doc_id in range(20)
    ]
    filtered_df = evaluate_quality(
        spark.createDataFrame(rows, "doc_id long, text string, source string")
    ).where("kept")
    plan_nodes = (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    )
    # Metrics are computed once for texts that may contain boilerplate, and once for those that bypass the join.
    assert [
        "Generate" in node for node in plan_nodes if "regexp_extract_all" in node
    ] == [True, True]
    assert (
        sorted(row.n_lines_removed for row in filtered_df.collect())
        == [0] * 12 + [1] * 8
    )
