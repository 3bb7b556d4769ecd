"""Tests for token encoding, token files and sequence packing, using the tokenizer as the reference."""

import json
import zlib
from collections import Counter, defaultdict
from functools import cache
from io import BytesIO
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfrank.llm import jobs, packing, token_files
from shelfrank.llm.kernels.elias_fano import EliasFano
from shelfrank.llm.kernels.encoding import CachingEncoder
from shelfrank.llm.kernels.patterns import (
    best_fit_decreasing,
    fit_repeat_counts,
    plan_packing,
)
from shelfrank.llm.tokenizing import TokenizerConfig
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    generate_text,
    read_rows,
    create_documents_df,
    collect_row_counts,
    with_conflicting_columns,
)

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
FRAGMENTS = [
    *" \n\t.,!-'aZ7éÉЯё×÷İΣß日😀 \u0085 　́\x1c",
    "  ",
    " the",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@cache
def tokenizers(name: str) -> tuple[Tokenizer, CachingEncoder]:
    definition = TokenizerConfig.from_file(name, 0).definition
    return Tokenizer.from_str(definition), CachingEncoder(definition)


def encode_token_ids(name: str, text: str | None, end_id: int) -> list[int]:
    return [
        *tokenizers(name)[0].encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        max_size=4,
    )
)
def test_caching_encoder_matches_full_text_encoding(name, texts):
    ids, offsets = tokenizers(name)[1].encode(pa.array(texts, pa.string()), 7)
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        encode_token_ids(name, t, 7) for t in texts
    ]


def test_unknown_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_settings = json.loads(TokenizerConfig.from_file(BYTE_LEVEL, 0).definition)
    tokenizer_settings["pre_tokenizer"]["add_prefix_space"] = True
    definition = json.dumps(tokenizer_settings)
    text = "one, two.\nthree"
    expected = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert CachingEncoder(definition).encode(pa.array([text, None]), 0)[0].tolist() == [
        *expected,
        0,
        0,
    ]


@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50), max_size=700).map(sorted)
)
def test_elias_fano_round_trip(values):
    encoded = EliasFano.read(
        BytesIO(EliasFano.encode(np.array(values, np.uint64)).to_bytes())
    )
    assert encoded.select(np.arange(len(values))[::-1]).tolist() == values[::-1]
    with pytest.raises(IndexError):
        encoded[len(values)]


def test_elias_fano_size_is_near_optimal():
    values = np.cumsum(np.random.default_rng(0).geometric(1 / 1000, 100_000))
    encoded = EliasFano.encode(values)
    assert 8 * len(encoded.to_bytes()) / len(values) < np.log2(1000) + 2.3
    assert np.array_equal(encoded.select(np.arange(len(values))), values)
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode(values[::-1])


def test_token_files_contain_all_documents_in_order(spark, corpus):
    rows = read_rows(corpus, "documents", "doc_id", "text")
    rows.sort(
        key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode())
    )
    encoded_docs = [encode_token_ids(WORD_LEVEL, text, 2) for _, text in rows]
    starts = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (row[0], start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for row, start, ids in zip(rows, starts, encoded_docs)
    ]
    assert collect_row_counts(jobs.token_file_report(spark, corpus)) == Counter(
        expected
    )


def test_shards_roll_over_and_support_doc_id_range_reads(spark, tmp_path):
    texts = {3 * i: f"{i} {generate_text(i % 5, 200)}" for i in range(13_000)}
    tokenizer_config = TokenizerConfig.from_file(BYTE_LEVEL, end_id=70_000)
    output_dir = tmp_path / "tokens"
    token_files.write_token_files(
        with_conflicting_columns(create_documents_df(spark, texts.items())),
        tokenizer_config,
        output_dir,
        1,
    )
    assert list(output_dir.glob("*-00001.ids"))
    assert sum(file.stat().st_size for file in output_dir.glob("*.idx")) < 2.5 * len(
        texts
    )

    offsets_df = token_files.read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "length(ids) div 4"
    )
    doc_ids, starts, sizes = zip(*sorted(offsets_df.collect()))
    assert list(doc_ids) == list(texts) and list(starts) == list(
        accumulate(sizes[:-1], initial=0)
    )
    range_df = token_files.read_token_files(spark, output_dir, (13_400, 13_600)).select(
        "doc_id", "ids"
    )
    expected_doc_ids = [doc_id for doc_id in texts if 13_400 <= doc_id <= 13_600]
    assert dict(range_df.collect()) == {
        doc_id: pack_token_ids(encode_token_ids(BYTE_LEVEL, texts[doc_id], 70_000))
        for doc_id in expected_doc_ids
    }


def assert_packed_without_gaps(packed_pieces: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(sequences[piece.sequence_id])
        sequences[piece.sequence_id].append(piece.length)
    assert all(sum(lengths) <= capacity for lengths in sequences.values())
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def test_packs_each_piece_once_with_near_optimal_sequence_count(spark, corpus):
    expected = Counter()
    for doc_id, text in read_rows(corpus, "documents", "doc_id", "text"):
        ids = encode_token_ids(BYTE_LEVEL, text, 0)
        for piece_index, end in enumerate(range(len(ids), 0, -2048)[::-1]):
            start = max(end - 2048, 0)
            expected[
                doc_id,
                piece_index,
                start,
                end - start,
                zlib.crc32(pack_token_ids(ids[start:end])),
            ] += 1
    packed_pieces = jobs.pack_sequences(spark, corpus).collect()
    assert Counter(tuple(piece)[:5] for piece in packed_pieces) == expected
    assert (
        assert_packed_without_gaps(packed_pieces, 2048)
        <= 1.02 * sum(piece.length for piece in packed_pieces) / 2048 + 1
    )


def test_sequences_concatenate_token_ids_in_piece_order(spark, as_if_large):
    texts = {doc_id: generate_text(doc_id, doc_id % 12) for doc_id in range(300)}
    pieces_df = packing.split_into_pieces(
        create_documents_df(spark, texts.items()),
        TokenizerConfig.from_file(BYTE_LEVEL, 0),
        64,
    )
    sequences = packing.assemble_sequences(packing.pack_pieces(pieces_df, 64)).collect()
    assert sorted(
        doc_id for sequence in sequences for doc_id in sequence.doc_ids
    ) == list(texts)
    for sequence in sequences:
        assert sequence.ids == b"".join(
            pack_token_ids(encode_token_ids(BYTE_LEVEL, texts[doc_id], 0))
            for doc_id in sequence.doc_ids
        )


def test_sequences_preserve_null_and_duplicate_doc_ids(spark):
    rows = [(0, 2, 7, 1, b"cccc"), (0, 0, None, 1, b"aaaa"), (0, 1, 7, 1, b"bbbb")]
    packed_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, doc_id long, length long, ids binary"
    )
    (sequence,) = packing.assemble_sequences(
        packed_df.selectExpr("*", "1 AS doc_ids", "2 AS lengths")
    ).collect()
    assert sequence == (0, [None, 7, 7], [1, 1, 1], b"aaaabbbbcccc")
    assert packing.assemble_sequences(packed_df.limit(0)).isEmpty()


def test_packing_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    pieces_df = (
        with_conflicting_columns(spark.range(500))
        .drop("length")
        .selectExpr("*", "if(id < 400, 3, 7) AS length")
    )
    packed_df = packing.pack_pieces(pieces_df, 10)
    assert_extra_columns_preserved(packed_df, "length", "offset")
    assert assert_packed_without_gaps(packed_df.collect(), 10) == 200
    for length in ("0", "11", "NULL"):
        with pytest.raises(ValueError, match="no length between 1 and 10"):
            packing.pack_pieces(spark.sql(f"SELECT bigint({length}) AS length"), 10)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 9, 10**12]), min_size=1, max_size=24))
def test_packing_plan_matches_length_histogram(counts):
    packed_counts = Counter()
    for runs, count in plan_packing(np.array([0, *counts])):
        assert count > 0 and sum(length * repeats for length, repeats in runs) <= len(
            counts
        )
        for length, repeats in runs:
            packed_counts[length] += repeats * count
    assert packed_counts == Counter(dict(enumerate(counts, 1)))


def test_packing_plan_finds_exact_triples_where_best_fit_wastes_capacity():
    histogram = np.zeros(101, np.int64)
    for triple, repeats in (
        ((45, 30, 25), 7000),
        ((40, 33, 27), 5000),
        ((38, 36, 26), 3000),
    ):
        histogram[list(triple)] += repeats
    triples, repeats = fit_repeat_counts(histogram)
    assert (triples.sum(axis=1) == 100).all() and (repeats >= 0).all()
    assert sum(pattern.count for pattern in plan_packing(histogram)) == 15_000
    assert (
        sum(pattern.count for pattern in best_fit_decreasing(histogram.tolist()))
        > 16_000
    )
