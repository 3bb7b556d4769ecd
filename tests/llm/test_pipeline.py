"""End-to-end pipeline tests, and checks that native operators run no Python on the executors."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from shelfrank.llm import jobs
from shelfrank.llm.tables import SCHEMAS, open_table
from shelfrank.sources.store import Scratch
from tests.llm.corpus import (
    SAMPLE_QUESTION,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.test_tokens import (
    BYTE_LEVEL,
    assert_packed_without_gaps,
    encode_token_ids,
    pack_token_ids,
)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(1, 9)}
    texts_with_menus = {
        doc_id: f"Home | About | Contact\n{text}" for doc_id, text in texts.items()
    }
    # The password is made up for this test.
    text_with_secret = f"{generate_text(14, 30)} password=made-up-value"
    dirty_texts = {
        10: "too short",
        11: texts[1],
        12: replace_random_words(texts[2], 0, 1),
        13: f"{generate_text(13, 30)} {SAMPLE_QUESTION}",
        14: text_with_secret,
    }
    rows = [
        (doc_id, text, "en", "site", len(text))
        for doc_id, text in (texts_with_menus | dirty_texts).items()
    ]
    data_dir = write_corpus(
        tmp_path, {"documents": rows, "benchmark": [(1, SAMPLE_QUESTION)]}
    )

    expected, documents_df = texts | dirty_texts, open_table(
        spark, data_dir, "documents"
    )
    expected_changes = [
        {10: None},
        {11: None, 12: None},
        {13: None},
        {14: f"{generate_text(14, 30)} [SECRET]"},
    ]
    for (_, stage), change in zip(corpus_pipeline.STAGES, expected_changes):
        expected = {
            doc_id: text for doc_id, text in (expected | change).items() if text
        }
        documents_df = Scratch(spark).keep(
            stage(spark, with_conflicting_columns(documents_df), data_dir)
        )
        assert documents_df.dtypes == open_table(spark, data_dir, "documents").dtypes
        assert sorted(documents_df.collect()) == [
            (doc_id, text, "en", "site", len(text)) for doc_id, text in expected.items()
        ]

    packed_df = corpus_pipeline.pack_sequences(
        spark, with_conflicting_columns(documents_df), data_dir
    )
    for pieces in (packed_df.collect(), corpus_pipeline.run(spark, data_dir).collect()):
        assert {piece.doc_id: piece.ids for piece in pieces} == {
            doc_id: pack_token_ids(encode_token_ids(BYTE_LEVEL, text, 0))
            for doc_id, text in expected.items()
        }
        assert_packed_without_gaps(pieces, jobs.SEQUENCE_TOKENS)


def test_keeps_one_intact_document_per_near_duplicate_group(spark):
    texts = {
        1_000 * group_size
        + i: "\n".join(
            [
                *(generate_text((group_size, line), 20) for line in range(10)),
                generate_text((i, -group_size), 4),
            ]
        )
        for group_size in (6, 60, 600)
        for i in range(group_size)
    }
    documents_df = spark.createDataFrame(
        [(*item, "en", "site", 0) for item in texts.items()], SCHEMAS["documents"]
    )
    for _, stage in corpus_pipeline.STAGES[:2]:
        documents_df = Scratch(spark).keep(stage(spark, documents_df, ""))
    assert dict(documents_df.select("doc_id", "text").collect()) == {
        doc_id: texts[doc_id] for doc_id in (6_000, 60_000, 600_000)
    }


def test_handles_edge_case_rows_and_empty_input(spark, awkward, no_rows):
    pieces = corpus_pipeline.run(spark, awkward).where("piece = 0").collect()
    assert Counter(piece.doc_id for piece in pieces) == Counter(
        [7, 10, 11, 11, None, 12, 16, -(2**63), 2**63 - 1]
    )
    assert corpus_pipeline.run(spark, no_rows).isEmpty()


def filter_urls(spark, data_dir: str):
    pages_df = open_table(spark, data_dir, "pages")
    return jobs.url_verdicts(
        pages_df, pages_df.select("url", lit(True).alias("blocked"))
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.quality_report,
        jobs.pseudonymised_documents,
        filter_urls,
        jobs.line_dedup_report,
    ],
)
def test_native_operators_run_no_python_on_executors(spark, awkward, monkeypatch, job):
    dfs, original_keep = [], Scratch.keep
    monkeypatch.setattr(
        Scratch,
        "keep",
        lambda scratch, df: dfs.append(df) or original_keep(scratch, df),
    )
    dfs.append(job(spark, awkward))
    plans = "".join(df._jdf.queryExecution().executedPlan().toString() for df in dfs)
    assert not any(
        node in plans
        for node in (
            "Python",
            "Pandas",
            "Arrow",
            "ExistingRDD",
            "Cartesian",
            "NestedLoop",
        )
    )
