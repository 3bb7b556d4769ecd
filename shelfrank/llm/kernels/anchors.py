"""Content-defined anchors (minimizers): one substring per sliding window, selected by the window's content alone."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shelfrank.llm.kernels.buffers import (
    GOLDEN_GAMMA,
    mix64,
    sliding_uint64,
    run_offsets,
)

_WINDOWS_PER_CHUNK = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)


class Anchors(NamedTuple):
    """Runs of consecutive windows that share an anchor: each run's start offset, window count and anchor hash."""

    starts: np.ndarray
    counts: np.ndarray
    hashes: np.ndarray


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_length: int
) -> Anchors:
    """Find the `anchor_length`-byte anchor of each window within a single text. Identical windows get equal hashes."""
    chunk_size = _WINDOWS_PER_CHUNK + window_size - 1
    inverse_base = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
    powers, inverse_powers = (
        np.cumprod(np.full(chunk_size, base)) for base in (GOLDEN_GAMMA, inverse_base)
    )
    text_lengths = np.diff(offsets)
    window_counts = np.maximum(text_lengths - window_size + 1, 0)
    is_valid_start = np.repeat(
        np.tile([True, False], len(text_lengths)),
        np.column_stack([window_counts, text_lengths - window_counts]).ravel(),
    )

    chunk_results = [
        (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    ]
    for chunk_start in range(0, len(data) - window_size + 1, _WINDOWS_PER_CHUNK):
        chunk = data[chunk_start : chunk_start + chunk_size]
        minimizers = _find_minimizer_positions(chunk, window_size, anchor_length)
        minimizers[~is_valid_start[chunk_start : chunk_start + len(minimizers)]] = -1
        run_bounds = run_offsets(minimizers)
        valid_runs = np.flatnonzero(minimizers[run_bounds[:-1]] >= 0)
        positions = minimizers[run_bounds[valid_runs]]
        prefix_sums = np.cumulative_sum(
            chunk * powers[: len(chunk)], include_initial=True
        )
        hashes = mix64(
            (prefix_sums[positions + anchor_length] - prefix_sums[positions])
            * inverse_powers[positions]
        )
        chunk_results.append(
            (
                chunk_start + run_bounds[valid_runs],
                np.diff(run_bounds)[valid_runs],
                hashes,
            )
        )
    return Anchors(*(np.concatenate(column) for column in zip(*chunk_results)))


def _find_minimizer_positions(
    data: np.ndarray, window_size: int, anchor_length: int
) -> np.ndarray:
    """Return the position of each window's leftmost `anchor_length`-byte substring with the minimum prefix hash."""
    substring_count = len(data) - anchor_length + 1
    candidates_per_window = window_size - anchor_length + 1
    prefixes = sliding_uint64(data)[:substring_count] << np.uint64(
        8 * max(8 - anchor_length, 0)
    )
    min_keys = prefixes * GOLDEN_GAMMA & ~_POSITION_MASK | np.arange(
        substring_count, dtype=np.uint64
    )
    covered = 1
    while covered < candidates_per_window:
        step = min(covered, candidates_per_window - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered = covered + step
    return (min_keys & _POSITION_MASK).view(np.int64)
