"""Test truncated SVD and the embeddings built on it against dense linear algebra."""

import numpy as np
import pyarrow.compute as pc
import pytest

from shelfrank.definitions import definition
from shelfrank.kernels.arrays import to_matrix
from shelfrank.operators.svd import truncated_svd
from shelfrank.plans import embeddings
from shelfrank.session import MAX_GROUP_ROWS, MAX_SHARD_ENTRIES, MAX_SHUFFLED_SHARDS
from shelfrank.sources.reports import create_small_dataframe
from shelfrank.sources.store import Scratch
from tests.compare import defined, run_sql
from tests.quality import to_dense_matrix, singular_values


def assert_leading_projections(projections, matrix):
    """Assert that the projections capture 95-100% of the optimal rank-100 energy, with components in descending order."""
    optimal_energy = np.sum(singular_values(matrix, 100) ** 2)
    energies = np.sum(projections**2, axis=0)
    assert projections.shape == (len(matrix), 100)
    assert 0.95 * optimal_energy <= energies.sum() <= optimal_energy * (1 + 1e-9)
    assert np.all(np.diff(energies) <= 1e-9 * optimal_energy)
    assert np.all(
        np.linalg.norm(projections, axis=1) <= np.linalg.norm(matrix, axis=1) + 1e-7
    )
    assert not projections[
        :, np.linalg.matrix_rank(matrix @ matrix.T, hermitian=True) :
    ].any()


def decompose(spark, matrix, rank, **options):
    """Run a truncated SVD, check that its factors are consistent, and return the singular values."""
    entries = ((*index, value) for index, value in np.ndenumerate(matrix) if value)
    entries_df = create_small_dataframe(
        spark, entries, "row long, column long, value double"
    )
    with Scratch(spark) as scratch:
        svd = truncated_svd(
            scratch.keep(entries_df), rank, seed=1, scratch=scratch, **options
        )
        projections, directions = (
            to_matrix(factor.toArrow().sort_by("id")["vector"])
            for factor in (svd.projections, svd.directions)
        )
    np.testing.assert_allclose(
        directions.T @ directions, np.diag(svd.singular_values > 0), atol=1e-6
    )
    np.testing.assert_allclose(projections, matrix @ directions, atol=1e-8)
    return svd.singular_values


@pytest.mark.parametrize("shape", [(200, 60), (60, 200)])
def test_svd_handles_ill_conditioned_sharded_matrix(spark, configure, shape):
    configure(MAX_SHARD_ENTRIES.key, 2_500)
    configure(MAX_GROUP_ROWS.key, 3)
    rng = np.random.default_rng(0)
    left, right = (np.linalg.qr(rng.normal(size=(dim, 8)))[0] for dim in shape)
    spectrum = np.logspace(2, -2, 8)
    np.testing.assert_allclose(
        decompose(spark, left * spectrum @ right.T, 10), [*spectrum, 0, 0], rtol=1e-5
    )


@pytest.mark.parametrize("shape", [(400, 300), (300, 400)])
def test_svd_handles_rows_and_columns_too_large_for_one_shard(spark, configure, shape):
    configure(MAX_SHARD_ENTRIES.key, 400)
    configure(MAX_SHUFFLED_SHARDS.key, 1 if shape[0] > shape[1] else 8)
    matrix = np.random.default_rng(0).normal(size=shape)
    matrix[2:, 2:] = 0
    np.testing.assert_allclose(
        decompose(spark, matrix, 6), np.linalg.svd(matrix)[1][:6], atol=1e-8
    )


def test_svd_converges_to_strict_tolerance_and_rejects_non_finite_values(spark):
    matrix = np.diag(np.linspace(1, 0.3, 90))
    np.testing.assert_allclose(
        decompose(spark, matrix, 2, tolerance=1e-5), matrix.diagonal()[:2], rtol=1e-5
    )
    with pytest.raises(FloatingPointError):
        decompose(spark, np.array([[1.0, np.inf]]), 1)


def test_ppmi_word_vectors_capture_leading_components(spark, shop):
    actual = embeddings.ppmi_word_vectors(spark, shop).toArrow()
    words = actual["word"].to_pylist()
    assert sorted(words) == sorted(
        set(defined(shop, "repeated_corpus_words")["word"].to_pylist())
    )
    pairs = defined(shop, "word_cooccurrence_ppmi").to_pylist()
    matrix = to_dense_matrix(
        ((row["word"], row["context_word"], row["ppmi"]) for row in pairs), words
    )
    assert_leading_projections(to_matrix(actual["embedding"]), matrix)


def test_ppmi_text_vectors_capture_leading_components(spark, shop):
    def get_text_key(row):
        return row["id"], row["brand_no"], row["field"]

    actual = embeddings.ppmi_text_vectors(spark, shop).toArrow()
    assert actual.num_rows == defined(shop, "embedding_corpus").num_rows
    entries = (
        (get_text_key(row), row["word"], row["ppmi"])
        for row in defined(shop, "text_word_ppmi").to_pylist()
    )
    assert_leading_projections(
        to_matrix(actual["embedding"]),
        to_dense_matrix(entries, list(map(get_text_key, actual.to_pylist()))),
    )
