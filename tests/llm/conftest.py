"""Fixtures for the corpus data directories that every job is tested against."""

from __future__ import annotations

import pytest

from tests.llm.corpus import EDGE_CASE_CORPUS, write_corpus


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write an edge-case corpus with nulls in every column, empty and very long texts, ties and duplicate rows."""
    return write_corpus(tmp_path_factory.mktemp("awkward"), EDGE_CASE_CORPUS)


@pytest.fixture(scope="session")
def no_rows(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("no_rows"), {})


@pytest.fixture(scope="session", params=["awkward", "no_rows", "small"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(configure) -> None:
    """Force large-scale query plans on small data: no automatic broadcasts, and many blocks, ranges and shards."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.shelfrank.block.maxBytes", 8_000)
    configure("spark.shelfrank.range.maxKeys", 5_000)
    configure("spark.shelfrank.shard.maxEntries", 100)
