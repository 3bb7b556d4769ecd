"""Test global key counts, with and without relay stages, against an in-memory count."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfrank.llm import blocks
from shelfrank.llm.blocks import (
    MAX_BLOCK_BYTES,
    MAX_RANGE_KEYS,
    MAX_RANGE_SENDERS,
    BlockStore,
    KeyCounts,
    decode_global_counts,
)
from shelfrank.llm.jaccard import JaccardJoin
from shelfrank.llm.kernels.buffers import mix64
from shelfrank.llm.repeats import remove_repeated_substrings
from shelfrank.sources.store import Scratch
from tests.llm.corpus import replace_random_words, generate_text, create_documents_df

# Each document has key 0, a key shared with a few others, a key repeated only within it, and a unique key.
DOCUMENT_KEYS = [[0, 1 + i % 70, 1_000 + i, 1_000 + i, 2_000 + i] for i in range(200)]


def collect_block_key_stats(spark) -> list:
    """Return the (block, key, total, label) rows each block receives from a global count of `DOCUMENT_KEYS`."""

    def parse_keys(rows: pa.Table) -> np.ndarray:
        return np.array(
            " ".join(rows["text"].drop_null().to_pylist()).split(), np.int64
        )

    def count_keys(block_id: int, rows: pa.Table) -> KeyCounts:
        hashes, counts = np.unique(mix64(parse_keys(rows)), return_counts=True)
        return KeyCounts(
            hashes, counts, np.full(len(hashes), rows["doc_id"][0].as_py())
        )

    def build_key_stats(
        block_id: int, rows: pa.Table, global_counts: pa.Table
    ) -> pa.Table:
        keys = np.unique(parse_keys(rows))
        totals, labels = (
            values.astype(np.int64)
            for values in decode_global_counts(global_counts, len(keys))
        )
        doc_ids = np.full(len(keys), rows["doc_id"][0].as_py())
        return pa.table(
            {
                "block": doc_ids,
                "key": keys[np.argsort(mix64(keys))],
                "total": totals,
                "label": labels,
            }
        )

    texts = [" ".join(map(str, keys)) for keys in DOCUMENT_KEYS] + [None, " " * 50]
    with Scratch(spark) as scratch:
        block_store = BlockStore(
            create_documents_df(spark, enumerate(texts, 1)), scratch
        )
        schema = "block long, key long, total long, label long"
        return block_store.map_with(
            block_store.census(count_keys, 0.2), build_key_stats, schema
        ).collect()


@pytest.mark.parametrize(("senders", "exchanges"), [(1_000, 1), (6, 3)])
def test_global_counts_are_consistent_across_blocks_with_bounded_fan_in(
    spark, configure, monkeypatch, senders, exchanges
):
    for limit, value in (
        (MAX_BLOCK_BYTES, 1),
        (MAX_RANGE_KEYS, 100),
        (MAX_RANGE_SENDERS, senders),
    ):
        configure(limit.key, value)
    max_fan_ins = []
    original_answers = blocks._answers

    def record_fan_in(messages_df, *args):
        max_fan_ins.append(
            messages_df.groupBy("cell").count().agg(F.max("count")).first()[0]
        )
        return original_answers(messages_df, *args)

    monkeypatch.setattr(blocks, "_answers", record_fan_in)
    key_stats = collect_block_key_stats(spark)
    totals = Counter(key for keys in DOCUMENT_KEYS for key in keys)
    expected = [
        (block, key, totals[key])
        for block, keys in enumerate(DOCUMENT_KEYS, 1)
        for key in sorted(set(keys))
    ]
    assert sorted(row[:3] for row in key_stats) == expected

    labels_by_key = defaultdict(set)
    for row in key_stats:
        labels_by_key[row.key].add(row.label)
    assert all(
        len(labels) == 1 and key in DOCUMENT_KEYS[min(labels) - 1]
        for key, labels in labels_by_key.items()
        if totals[key] > 1
    )
    # Blocks are assigned to groups by hash, so small groups vary in size.
    assert len(max_fan_ins) == exchanges and max(max_fan_ins) <= 3 * senders


def test_operators_return_correct_results_with_relay_stages(spark, configure):
    configure(MAX_BLOCK_BYTES.key, 3_000)
    configure(MAX_RANGE_SENDERS.key, 6)
    near_duplicates_df = create_documents_df(
        spark,
        (
            (i, replace_random_words(generate_text(i % 20, 200), i, 1))
            for i in range(40)
        ),
    )
    components_df = (
        JaccardJoin(near_duplicates_df).components().select("doc_id", "component_id")
    )
    assert dict(components_df.collect()) == {i: i % 20 for i in range(40)}

    passages = [generate_text(i % 20, 100) for i in range(30)]
    documents_df = create_documents_df(
        spark, ((i, "AB"[i // 20] + text) for i, text in enumerate(passages))
    )
    deduplicated = {
        row.doc_id: row.kept.decode()[1:]
        for row in remove_repeated_substrings(documents_df).collect()
    }
    assert deduplicated == {
        i: text if passages.count(text) == 1 else "" for i, text in enumerate(passages)
    }
