"""Test pruned and approximate nearest neighbour search against brute-force scoring."""

import numpy as np
import pytest

from shelfrank.kernels.arrays import l2_normalize_rows
from shelfrank.operators.vector_search import KMeansTree
from shelfrank.session import MAX_GROUP_ROWS
from shelfrank.sources.reports import create_small_dataframe
from shelfrank.sources.schemas import DESCRIPTIONS, SAVED_VECTORS, SEARCH_RESULTS
from shelfrank.sources.store import Scratch
from tests.made_up import read_rows


def test_multilevel_tree_with_split_cells_finds_nearest_neighbours(spark, configure):
    configure(MAX_GROUP_ROWS.key, 400)
    rng = np.random.default_rng(0)
    points = l2_normalize_rows(
        rng.normal(size=(30, 8))[rng.integers(30, size=1_600)]
        + rng.normal(0, 0.3, (1_600, 8))
    )
    points[100:600] = points[100]

    def create_embeddings_df(id_col, vectors):
        return create_small_dataframe(
            spark,
            enumerate(vectors.tolist()),
            f"{id_col} long, embedding array<double>",
        )

    with Scratch(spark) as scratch:
        index = KMeansTree(
            create_embeddings_df("item", points[100:]),
            scratch,
            cell_items=16,
            branches=12,
        )
        neighbours = index.neighbours(
            create_embeddings_df("query", points[:100]), 5
        ).collect()
    top_k_thresholds = np.sort(points[:100] @ points[100:].T)[:, -5]
    assert len({(row.query, row.item) for row in neighbours}) == 500
    assert (
        np.mean(
            [row.similarity >= top_k_thresholds[row.query] - 1e-9 for row in neighbours]
        )
        >= 0.95
    )


@pytest.mark.parametrize(("branches", "levels"), [(16, 2), (6, 3)])
def test_deeper_trees_maintain_recall_on_pooled_embeddings(
    spark, medium, branches, levels
):
    word_vectors = l2_normalize_rows(
        np.array(
            [vector for _, vector in read_rows(medium, SAVED_VECTORS) if any(vector)]
        )
    )
    rng = np.random.default_rng(0)
    frequencies = 1 / np.arange(10, len(word_vectors) + 10)
    doc_vectors, query_vectors = (
        l2_normalize_rows(
            word_vectors[
                rng.choice(len(word_vectors), shape, p=frequencies / frequencies.sum())
            ].sum(axis=1)
        )
        for shape in ((3_000, 40), (600, 3))
    )
    with Scratch(spark) as scratch:
        items_df, queries_df = (
            scratch.keep(
                create_small_dataframe(
                    spark,
                    enumerate(vectors.tolist()),
                    f"{id_col} long, embedding array<double>",
                )
            )
            for id_col, vectors in (("item", doc_vectors), ("query", query_vectors))
        )
        index = KMeansTree(items_df, scratch, cell_items=16, branches=branches)
        neighbours = index.neighbours(queries_df, 10, trials=100).collect()
    top_k_thresholds = np.sort(query_vectors @ doc_vectors.T)[:, -10]
    assert (
        len(index.levels) == levels
        and len({(row.query, row.item) for row in neighbours}) == 6_000
    )
    assert (
        np.mean(
            [row.similarity >= top_k_thresholds[row.query] - 1e-9 for row in neighbours]
        )
        >= 0.93
    )
