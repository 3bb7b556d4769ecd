"""Train/test split based on a hash of the judgement id, so it is independent of row order and partitioning."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring, when

NUM_BUCKETS = 100
NUM_FOLDS = 5


@dataclass(frozen=True)
class Split:
    """Deterministic split that holds out keys whose seeded hash bucket is below `test_percent`."""

    test_percent: int = 30
    seed: int = 0

    def bucket(self, key: Column) -> Column:
        """Return a hash bucket from 0 to 99 that depends only on the key and the seed."""
        digest = md5(concat(key.cast("string"), lit(str(self.seed))))
        return (conv(substring(digest, 1, 8), 16, 10).cast("long") % NUM_BUCKETS).cast(
            "int"
        )

    def is_test(self, key: Column) -> Column:
        """Return whether rows with this key are held out from training."""
        return self.bucket(key) < self.test_percent

    def side(self, key: Column) -> Column:
        """Return the split label for the key: 'test' or 'train'."""
        return when(self.is_test(key), "test").otherwise("train")


@dataclass(frozen=True)
class ValidationSplit(Split):
    """Split that holds out the first fold. Apply it to the training rows of a `Split` with the same seed."""

    def is_test(self, key: Column) -> Column:
        return self.bucket(key) % NUM_FOLDS == 0
