"""Test that terms unique to one text share a single vector without changing the latent space."""

import numpy as np

from shelfrank.kernels.arrays import to_matrix
from shelfrank.operators import lsa
from shelfrank.session import MAX_SHARD_ENTRIES, MAX_SHUFFLED_SHARDS
from shelfrank.sources.reports import create_small_dataframe
from shelfrank.sources.store import Scratch

COMMON, RARE = 12, 6


def fitted(spark, matrix):
    """Fit LSA and return the stored vector count, the concepts, and the text, projection and direction matrices."""
    entries = (
        ("title", row, row, 1, term, value)
        for (row, term), value in np.ndenumerate(matrix)
        if value
    )
    schema = "field string, text_id long, text_key long, copies long, term_id long, weight double"
    texts = spark.range(len(matrix)).selectExpr(
        "'title' AS field", "id AS text_id", "id AS text_key", "1 AS copies"
    )
    docs = texts.selectExpr("*", "array('any') AS terms")
    terms = spark.range(matrix.shape[1]).selectExpr(
        "'title' AS field", "id AS term_id", "string(id) AS term"
    )
    with Scratch(spark) as scratch:
        weights = scratch.keep(create_small_dataframe(spark, entries, schema))
        vectors_df = scratch.keep(
            lsa.fit_latent_space(
                docs, weights, "title", lsa.LsaConfig(components=3), scratch
            )
        )
        space = lsa.LatentSpace("title", 3, vectors_df)
        result_dfs = space.text_vectors(), space.project(weights), space.directions()
        matrices = [
            to_matrix(df.toArrow().sort_by(df.columns[0])["vector"])
            for df in result_dfs
        ]
        return (
            vectors_df.count(),
            [
                row.top_terms
                for row in sorted(space.concepts(docs, terms, 20).collect())
            ],
            matrices,
        )


def test_terms_unique_to_one_text_share_one_vector(spark, configure):
    rng, num_texts = np.random.default_rng(0), 100
    rare_weights = np.repeat(np.eye(num_texts), RARE, axis=1) * rng.normal(
        scale=0.2, size=num_texts * RARE
    )
    matrix = np.hstack([rng.normal(size=(num_texts, COMMON)), rare_weights])
    configure(MAX_SHARD_ENTRIES.key, 300)
    _, baseline_concepts, baseline_matrices = fitted(spark, matrix)
    configure(MAX_SHUFFLED_SHARDS.key, 1)
    num_vectors, concepts, matrices = fitted(spark, matrix)

    assert num_vectors == num_texts + (COMMON + num_texts) + 1
    assert concepts == baseline_concepts
    for actual, expected in zip(matrices, baseline_matrices):
        np.testing.assert_allclose(actual, expected, atol=1e-5)
    *projections, directions = matrices
    np.testing.assert_allclose(projections, [matrix @ directions] * 2, atol=1e-9)
