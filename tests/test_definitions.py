"""Test that every job with a SQL definition returns the same rows as that definition."""

import math

import pytest

from shelfrank.definitions import list_definition_names
from shelfrank.jobs import JOBS
from shelfrank.session import (
    MAX_BROADCAST_BYTES,
    MAX_GROUP_ROWS,
    MAX_INLINE_WORDS,
    MAX_SHARD_ENTRIES,
    STORE_DIR_KEY,
)
from shelfrank.sources.schemas import JUDGEMENTS
from tests.compare import assert_same_rows, defined
from tests.made_up import write_tables

DEFINED_JOBS = [name for name in JOBS if name in list_definition_names()]


@pytest.fixture(scope="module")
def large_data_store(tmp_path_factory):
    return tmp_path_factory.mktemp("store")


@pytest.fixture(scope="module")
def two_rows(tmp_path_factory):
    """Write a synthetic dataset small enough to verify by hand. Missing descriptions and brands appear as `null`."""
    judgements = [(1, 1, "red saw red", "saw", 3.0), (2, 2, "red nail", "nail", 1.0)]
    return write_tables(tmp_path_factory.mktemp("two_rows"), {JUDGEMENTS: judgements})


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_definition(spark, shop, name):
    assert_same_rows(JOBS[name](spark, shop).toArrow(), defined(shop, name))


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_large_data_plan_matches_sql_definition(
    spark, odd, configure, large_data_store, name
):
    configure(STORE_DIR_KEY, large_data_store)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    for limit, value in (
        (MAX_BROADCAST_BYTES, 0),
        (MAX_INLINE_WORDS, 1),
        (MAX_GROUP_ROWS, 2),
        (MAX_SHARD_ENTRIES, 30_000),
    ):
        configure(limit.key, value)
    assert_same_rows(JOBS[name](spark, odd).toArrow(), defined(odd, name))


def test_ppmi_matches_hand_computed_values(spark, two_rows):
    """Of the 8 ordered co-occurrence pairs, 5 start with `red`, 2 with `saw` and 1 with `nail`."""
    actual = {
        row[:2]: row[2:]
        for row in JOBS["word_cooccurrence_ppmi"](spark, two_rows).collect()
    }
    assert len(actual) == 5 and actual["red", "red"] == (2, 0)
    assert actual["red", "saw"] == pytest.approx((2, math.log(2 * 8 / (5 * 2))))
    assert actual["nail", "red"] == pytest.approx((1, math.log(1 * 8 / (1 * 5))))
