"""Tests that shuffle size in approximate search does not grow with the number of cells probed per query."""

import numpy as np

from shelfrank.kernels.arrays import l2_normalize_rows
from shelfrank.operators.vector_search import KMeansTree
from shelfrank.sources.reports import create_small_dataframe
from shelfrank.sources.store import Scratch
from tests.traffic import track_shuffle_bytes


def test_query_is_not_replicated_per_probed_cell(spark):
    rng = np.random.default_rng(0)
    item_vectors, query_vectors = (
        l2_normalize_rows(rng.normal(size=(count, 48))) for count in (1_200, 3_000)
    )
    with Scratch(spark) as scratch:
        items_df, queries_df = (
            scratch.keep(
                create_small_dataframe(
                    spark,
                    enumerate(vectors.tolist()),
                    f"{key} long, embedding array<double>",
                )
            )
            for key, vectors in (("item", item_vectors), ("query", query_vectors))
        )
        neighbours_df = KMeansTree(items_df, scratch, cell_items=8).neighbours(
            queries_df, 3, trials=100
        )
        get_shuffle_bytes = track_shuffle_bytes(spark)
        neighbours = neighbours_df.collect()
        assert get_shuffle_bytes() < 8 * query_vectors.nbytes
    third_best_similarity = np.sort(query_vectors @ item_vectors.T)[:, -3]
    assert len({(row.query, row.item) for row in neighbours}) == 9_000
    assert (
        np.mean(
            [
                row.similarity >= third_best_similarity[row.query] - 1e-9
                for row in neighbours
            ]
        )
        >= 0.93
    )
