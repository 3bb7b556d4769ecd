"""Tests that operators which assign ids or write files give identical results under repeated shuffle output loss."""

import pytest

from shelfrank.llm import jobs
from tests.llm.corpus import collect_row_counts


@pytest.mark.parametrize("job", [jobs.near_duplicate_groups, jobs.token_file_report])
def test_results_are_deterministic_across_retries(spark, small, request, job):
    baseline = collect_row_counts(job(spark, small))
    request.getfixturevalue("losing_shuffle_output")
    assert collect_row_counts(job(spark, small)) == baseline
