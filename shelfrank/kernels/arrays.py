"""Conversions between Arrow columns and numpy matrices, plus row-wise matrix operations."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

_CACHE_CHUNK_ELEMENTS = 1 << 17


def to_contiguous_array(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_matrix(column: ArrowColumn, dtype: type = np.float64) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix."""
    values = to_contiguous_array(column).flatten().to_numpy(zero_copy_only=False)
    return values.astype(dtype, copy=False).reshape(
        len(column), len(values) // max(len(column), 1)
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to a list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(matrix.shape[1])
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def pack_matrix(matrix: np.ndarray) -> pa.Array:
    """Serialise the rows of a matrix to a binary column, which Spark shuffles without per-element overhead."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.ravel())]
    )
    return rows.cast(pa.binary())


def unpack_matrix(column: ArrowColumn, width: int, dtype: type) -> np.ndarray:
    """Deserialise a binary column produced by `pack_matrix`."""
    rows = to_contiguous_array(column).cast(pa.binary(width * np.dtype(dtype).itemsize))
    values = np.frombuffer(
        rows.buffers()[1] or b"", dtype, (rows.offset + len(rows)) * width
    )
    return values.reshape(-1, width)[rows.offset :]


def unpack_floats(column: ArrowColumn, width: int) -> np.ndarray:
    """Deserialise `pack_matrix` rows, each either float32 or float64, into a float64 matrix."""
    is_float32 = is_single_precision(column, width)
    matrix = np.empty((len(column), width))
    if not is_float32.any():
        return unpack_matrix(column, width, np.float64)
    for mask, dtype in ((is_float32, np.float32), (~is_float32, np.float64)):
        matrix[mask] = unpack_matrix(column.filter(mask), width, dtype)
    return matrix


def is_single_precision(column: ArrowColumn, width: int) -> np.ndarray:
    return pc.binary_length(column).to_numpy() == 4 * width


def pack_arrays(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialise arrays of any shape and numeric dtype into a single binary value."""
    stream = io.BytesIO()
    for array in arrays:
        np.save(stream, np.ascontiguousarray(array), allow_pickle=False)
    return stream.getvalue()


def unpack_arrays(packed: pa.Scalar) -> list[np.ndarray]:
    """Deserialise a value produced by `pack_arrays`. Treat the returned arrays as read-only."""
    stream = pa.BufferReader(packed.as_buffer())
    arrays = []
    while stream.tell() < stream.size():
        np.lib.format.read_magic(stream)
        shape, _, dtype = np.lib.format.read_array_header_1_0(stream)
        values = np.frombuffer(
            stream.read_buffer(math.prod(shape) * dtype.itemsize), dtype
        )
        arrays.append(np.require(values, requirements=["ALIGNED"]).reshape(shape))
    return arrays


def random_vectors(keys: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Generate roughly unit-norm vectors by hashing each key, so all tasks get the same vector for a key and seed."""
    multipliers = (
        np.random.default_rng(seed).integers(2**64, size=(2, size), dtype=np.uint64) | 1
    )
    state = (keys.astype(np.uint64)[:, None] + 1) * multipliers[0]
    state = (state ^ (state >> 32)) * multipliers[1]
    return ((state >> 40).astype(np.float32) / 2**24 - 0.5) * math.sqrt(12 / size)


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. An all-zero row stays zero."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def rowwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the cosine similarity of each pair of rows, or 0 if either row is all zeros."""
    norm_products = np.sqrt(rowwise_dot(left, left) * rowwise_dot(right, right))
    return np.clip(
        rowwise_dot(left, right) / np.where(norm_products > 0, norm_products, 1), -1, 1
    )


def group_indices_by_key(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices at which each distinct key occurs."""
    if len(keys):
        order = np.argsort(keys, kind="stable")
        yield from np.split(order, np.flatnonzero(np.diff(keys[order])) + 1)


def sparse_dense_matmul(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    """Multiply a sparse COO matrix (rows, columns, values) with `num_rows` rows by `dense`.

    Rows with the same number of stored entries are batched together, in chunks that fit the CPU cache.
    """
    order = np.argsort(rows, kind="stable")
    columns = columns[order]
    values = values[order].astype(dense.dtype)
    nnz_per_row = np.bincount(rows, minlength=num_rows)
    row_offsets = np.cumsum(nnz_per_row) - nnz_per_row
    product = np.zeros((num_rows, dense.shape[1]), dense.dtype)
    for row_group in group_indices_by_key(nnz_per_row):
        nnz = nnz_per_row[row_group[0]]
        chunk_size = 1 + _CACHE_CHUNK_ELEMENTS // max(nnz * dense.shape[1], 1)
        for start in range(0, len(row_group) if nnz else 0, chunk_size):
            chunk = row_group[start : start + chunk_size]
            entry_indices = row_offsets[chunk, None] + np.arange(nnz)
            product[chunk] = (
                values[entry_indices][:, None, :] @ dense[columns[entry_indices]]
            )[:, 0]
    return product
