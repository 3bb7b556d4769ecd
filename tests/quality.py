"""Quality metrics for approximate and learned results, computed locally on dense matrices."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from shelfrank.kernels.arrays import l2_normalize_rows


def to_dense_matrix(entries: Iterable[tuple], row_keys: list) -> np.ndarray:
    """Build a dense matrix from (row, column, value) entries, keeping only the rows in `row_keys`, in that order."""
    row_index = {row: index for index, row in enumerate(row_keys)}
    selected_entries = [entry for entry in entries if entry[0] in row_index]
    column_index = {
        column: index
        for index, column in enumerate(sorted({entry[1] for entry in selected_entries}))
    }
    matrix = np.zeros((len(row_keys), len(column_index)))
    for row, column, value in selected_entries:
        matrix[row_index[row], column_index[column]] = value
    return matrix


def singular_values(matrix: np.ndarray, count: int) -> np.ndarray:
    gram = matrix @ matrix.T if len(matrix) < matrix.shape[1] else matrix.T @ matrix
    values = np.sqrt(np.maximum(np.linalg.eigvalsh(gram)[::-1][:count], 0))
    return np.pad(values, (0, count - len(values)))


def neighbour_agreement(vectors: np.ndarray, profiles: np.ndarray) -> float:
    """Return the mean cosine similarity of centred unit vectors between each row and its nearest neighbour by profile."""
    normalized = l2_normalize_rows(vectors)
    centred = l2_normalize_rows(normalized - normalized.mean(axis=0))
    similarity = l2_normalize_rows(profiles) @ l2_normalize_rows(profiles).T
    np.fill_diagonal(similarity, -np.inf)
    return float(np.mean(np.sum(centred * centred[similarity.argmax(axis=1)], axis=1)))
