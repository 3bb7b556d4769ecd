"""Truncated singular value decomposition of a sparse matrix that is large in both dimensions.

Uses randomised subspace iteration (Halko, Martinsson and Tropp, 2011). Both tall factors stay distributed;
only square matrices of about `rank` rows are collected to the driver. No column is dropped or hashed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from shelfrank.operators.bundles import to_singleton_bundles, explode_bundles
from shelfrank.operators.sharded_matrix import ShardedMatrix
from shelfrank.sources.store import Scratch

TOLERANCE = 0.03

_OVERSAMPLING = 50
_NEGLIGIBLE_THRESHOLD = 1e-12


@dataclass(frozen=True)
class Decomposition:
    """The top singular values, in descending order and zero-padded beyond the matrix rank, with both factors.

    `directions` holds each column's weight in the orthonormal right singular vectors, and `projections` holds
    each row's coordinates along them. Both have the columns id and vector. Signs are deterministic: they depend
    only on the matrix, not on the summation order across tasks. `direction_bundles` stores the directions in the
    `bundles` format, which is far more compact when many columns have only one entry.
    """

    singular_values: np.ndarray
    projections: DataFrame
    direction_bundles: DataFrame

    @property
    def directions(self) -> DataFrame:
        return explode_bundles(self.direction_bundles)


def truncated_svd(
    entries: DataFrame,
    rank: int,
    seed: int,
    scratch: Scratch,
    tolerance: float = TOLERANCE,
) -> Decomposition:
    """Compute the truncated SVD of an uncentred matrix of (row, column, value) entries; ids must be non-negative.

    Iterates until the relative increase is within `tolerance` for the sum of squared singular values, and within
    three times that for each value. The estimates increase towards the true values, so the loop always converges
    and has no iteration limit. `entries` should be materialised. The factors stay readable while `scratch` exists.
    """
    if tolerance <= 0:
        raise ValueError("the tolerance must be positive")
    matrix = ShardedMatrix(entries, rank + _OVERSAMPLING, scratch)
    product = matrix.random_product(seed)
    values = np.zeros(rank)
    while True:
        prev_product, prev_values = product, values
        basis = matrix.basis(prev_product)
        whitening = _whitening_matrix(prev_product.gram)
        product = matrix.product(basis, [whitening])
        if matrix.transposed:
            values, rotation = _top_singular_components(
                product.gram, product.image_gram, rank
            )
        else:
            values, rotation = _top_singular_components(
                product.image_gram, whitening.T @ prev_product.gram @ whitening, rank
            )
        if _has_converged(values, prev_values, tolerance):
            break
        matrix.release(prev_product)

    sign_reference = (
        product.bearing if matrix.transposed else prev_product.bearing @ whitening
    )
    rotation *= np.where(sign_reference @ rotation < 0, -1, 1)
    image = matrix.image(basis, [whitening, rotation])
    if matrix.transposed:
        return Decomposition(
            values,
            explode_bundles(matrix.bundles(product.sums, [rotation])),
            to_singleton_bundles(image),
        )
    return Decomposition(values, image, matrix.bundles(basis, [whitening, rotation]))


def _has_converged(
    values: np.ndarray, prev_values: np.ndarray, tolerance: float
) -> bool:
    within_tolerance = (
        values
        <= (1 + 3 * tolerance) * prev_values
        + np.sqrt(_NEGLIGIBLE_THRESHOLD) * values[0]
    )
    return bool(
        within_tolerance.all()
        and values @ values <= (1 + tolerance) * (prev_values @ prev_values)
    )


def _whitening_matrix(gram: np.ndarray) -> np.ndarray:
    """Return the transform that orthonormalises columns with the given Gram matrix.

    Near-zero eigenvalues are clamped rather than dropped, so the next iteration can still resolve their directions.
    """
    if not np.isfinite(gram).all():
        raise FloatingPointError("the matrix has values that are not finite")
    eigvals, eigvecs = np.linalg.eigh(gram)
    return eigvecs / np.sqrt(
        np.maximum(eigvals, np.finfo(float).eps * eigvals[-1] or 1)
    )


def _top_singular_components(
    projection_gram: np.ndarray, direction_gram: np.ndarray, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values in a subspace and the matrix that maps its spanning vectors to singular vectors."""
    eigvals, eigvecs = np.linalg.eigh(direction_gram)
    is_significant = eigvals > _NEGLIGIBLE_THRESHOLD * eigvals[-1]
    whitening = eigvecs[:, is_significant] / np.sqrt(eigvals[is_significant])
    squared_values, rotation = np.linalg.eigh(whitening.T @ projection_gram @ whitening)
    top_indices = np.flatnonzero(
        squared_values > _NEGLIGIBLE_THRESHOLD * squared_values.max(initial=0)
    )[::-1][:rank]
    padding = (0, rank - len(top_indices))
    return np.pad(np.sqrt(squared_values[top_indices]), padding), np.pad(
        whitening @ rotation[:, top_indices], ((0, 0), padding)
    )
