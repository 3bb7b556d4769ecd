"""Tests for repeated substring removal against brute-force window counts, and the BWT merge against sorted suffixes."""

import hashlib
import os
import random
from collections import Counter
from itertools import compress, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import jobs
from shelfrank.llm.kernels import burrows_wheeler
from shelfrank.llm.repeats import MAX_ANCHOR_COPIES, remove_repeated_substrings
from tests.llm.corpus import (
    replace_random_words,
    generate_text,
    read_rows,
    create_documents_df,
    collect_row_counts,
    with_conflicting_columns,
)


def reference_remove_repeats(rows: list[tuple], window: int) -> list[tuple]:
    """Return the expected doc_id, size in bytes, removed ranges and retained bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[start : start + window])
        for text in texts
        for start in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        keep_mask = bytearray(b"\1" * len(text))
        for start in range(len(text) - window + 1):
            if window_counts[hash(text[start : start + window])] > 1:
                keep_mask[start : start + window] = bytes(window)
        removed_runs = [
            list(positions)
            for is_kept, positions in groupby(range(len(text)), keep_mask.__getitem__)
            if not is_kept
        ]
        results.append(
            (
                doc_id,
                len(text),
                tuple((run[0], run[-1] + 1) for run in removed_runs),
                bytes(compress(text, keep_mask)),
            )
        )
    return results


def assert_matches_reference(documents_df, rows: list[tuple], window: int) -> None:
    result_rows = remove_repeated_substrings(documents_df, window).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), row.kept)
        for row in result_rows
    )
    assert actual == Counter(reference_remove_repeats(rows, window))


def test_report_matches_reference(spark, corpus):
    expected = Counter()
    for doc_id, size, removed_ranges, kept_bytes in reference_remove_repeats(
        read_rows(corpus, "documents", "doc_id", "text"), 400
    ):
        removal_stats = (size, size - len(kept_bytes), len(removed_ranges))
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected[
            doc_id,
            *removal_stats,
            digest,
            bool(removed_ranges),
            kept_bytes.decode(errors="replace"),
        ] += 1
    assert collect_row_counts(jobs.repeated_text_report(spark, corpus)) == expected


def test_repeat_requires_full_window_within_one_document(spark):
    short, exact, split = (
        generate_text(seed, 200).replace("é", "e") for seed in range(3)
    )
    texts = [f"A{short[:399]}B", f"C{short[:399]}D", f"E{exact[:400]}F", exact[:400]]
    rows = list(enumerate([*texts, split[:300], split[300:600], split]))
    assert [result[2] for result in reference_remove_repeats(rows, 400)] == [
        (),
        (),
        ((1, 401),),
        ((0, 400),),
        (),
        (),
        (),
    ]
    assert_matches_reference(
        with_conflicting_columns(create_documents_df(spark, rows, partitions=1)),
        rows,
        400,
    )


@pytest.mark.parametrize(
    ("window", "most_copies"), [(400, 64), (60, 3), (9, 2), (1, 5)]
)
def test_large_data_plans_handle_frequent_and_periodic_substrings(
    spark, as_if_large, configure, window, most_copies
):
    configure(MAX_ANCHOR_COPIES.key, most_copies)
    rng = random.Random(window)
    shared_text = generate_text("shared", 150)
    texts = [
        f"{generate_text(i, i % 30)} {replace_random_words(shared_text, i, i % 3)}"
        for i in range(150)
    ]
    texts += ["".join(rng.choices("ab", k=300)) for _ in range(10)] + [
        "abc" * size for size in (1, 20, 134, 500)
    ]
    texts += [
        generate_text("long", 9_000),
        replace_random_words(generate_text("long", 9_000), 0, 60),
        generate_text("twice", 90) * 2,
    ]
    rows = list(enumerate(texts))
    assert_matches_reference(create_documents_df(spark, rows), rows, window)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), max_size=25).map(bytes),
        min_size=1,
        max_size=7,
    ),
    st.integers(1, 4),
    st.integers(1, 30),
)
def test_bwt_merge_returns_suffix_order_and_lcp_array(strings, shard_count, depth):
    symbols = np.array(
        [
            symbol
            for string in strings
            for symbol in [*(byte + 1 for byte in string), 0]
        ],
        np.uint16,
    )
    shard_ids = np.repeat(
        np.arange(len(strings)) % shard_count, [len(string) + 1 for string in strings]
    )
    transforms = burrows_wheeler.transform_shards(symbols, shard_ids)
    merged = burrows_wheeler.merge(transforms._replace(positions=None), depth)

    suffixes = [
        string[start : start + depth]
        for string in strings
        for start in range(len(string) + 1)
    ]
    merged_suffixes = [
        suffixes[position] for position in transforms.positions[merged.rows]
    ]
    assert merged_suffixes == sorted(suffixes)
    assert merged.common_prefixes.tolist() == [
        0,
        *(
            len(os.path.commonprefix(pair))
            for pair in zip(merged_suffixes, merged_suffixes[1:])
        ),
    ]
