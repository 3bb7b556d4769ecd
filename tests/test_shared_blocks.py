"""Test the shared scratch resource that lets concurrent fits materialize training data once."""

import pytest
from shelfrank.sources.store import SharedScratchResource


def test_failed_build_is_retried_by_next_caller(spark):
    resource = SharedScratchResource()
    with pytest.raises(ZeroDivisionError), resource.use(spark, lambda _: 1 / 0):
        pass
    with resource.use(spark, lambda _: "first") as first, resource.use(
        spark, lambda _: "second"
    ) as second:
        assert first == second == "first"
