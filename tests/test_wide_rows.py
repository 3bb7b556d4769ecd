"""Tests that matrix rows for frequent words are split across shards to avoid shuffling one vector per context."""

import numpy as np

from shelfrank.kernels.arrays import to_matrix
from shelfrank.operators.bundles import explode_bundles
from shelfrank.operators.sharded_matrix import ShardedMatrix
from shelfrank.session import MAX_SHARD_ENTRIES, MAX_SHUFFLED_SHARDS
from shelfrank.sources.reports import create_small_dataframe
from shelfrank.sources.store import Scratch


def test_skewed_matrix_shares_few_vectors_across_shards(spark, configure):
    configure(MAX_SHARD_ENTRIES.key, 1_700)
    configure(MAX_SHUFFLED_SHARDS.key, 1)
    dense = np.random.default_rng(0).normal(size=(600, 400))
    num_frequent = 8
    identity = [np.eye(2)]
    dense[num_frequent:, num_frequent:] = 0
    nonzero_entries = (
        (*index, value) for index, value in np.ndenumerate(dense) if value
    )
    with Scratch(spark) as scratch:
        entries_df = scratch.keep(
            create_small_dataframe(
                spark, nonzero_entries, "row long, column long, value double"
            )
        )
        matrix = ShardedMatrix(entries_df, 2, scratch)
        basis = matrix.basis(matrix.random_product(0))
        assert basis.shared.count() == 2 * num_frequent
        dfs = explode_bundles(matrix.bundles(basis, identity)), matrix.image(
            basis, identity
        )
        vectors, product = (
            to_matrix(df.toArrow().sort_by("id")["vector"]) for df in dfs
        )
    np.testing.assert_allclose(
        product, (dense.T if matrix.transposed else dense) @ vectors, atol=1e-9
    )
