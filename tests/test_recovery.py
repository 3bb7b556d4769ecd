"""Test that job results are unchanged when shuffle output is repeatedly lost, simulating executor failures."""

import pytest

from shelfrank.jobs import JOBS
from shelfrank.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, STORE_DIR_KEY
from tests.compare import assert_same_rows, defined


@pytest.mark.usefixtures("losing_shuffle_output")
def test_row_numbers_ids_and_shards_are_stable_across_retries(
    spark, odd, configure, tmp_path
):
    configure(STORE_DIR_KEY, tmp_path)
    configure(MAX_BROADCAST_BYTES.key, 0)
    configure(MAX_GROUP_ROWS.key, 3)
    for job_name in ("text_word_ppmi", "saved_vector_features"):
        assert_same_rows(JOBS[job_name](spark, odd).toArrow(), defined(odd, job_name))
