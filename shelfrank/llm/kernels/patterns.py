"""Plan sequence packing from a length histogram using non-negative least squares (Krell et al., 2021).

Runtime depends only on the sequence capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

_NUM_SWEEPS = 12
_STEPS_PER_SWEEP = 150
_MIN_IMPROVEMENT = 1e-3


class PackingPattern(NamedTuple):
    """A layout shared by `count` sequences, run-length encoded as (piece length, multiplicity) pairs."""

    runs: tuple[tuple[int, int], ...]
    count: int


def plan_packing(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns that pack exactly `histogram[n]` pieces of each length n. The last index is the capacity."""
    triples, repeats = fit_repeat_counts(histogram)
    order = np.argsort(-repeats, kind="stable")
    plans = [
        _build_packing_plan(histogram, triples[order], round_fn(repeats[order]))
        for round_fn in (np.rint, np.floor)
    ]
    return min(plans, key=lambda plan: sum(pattern.count for pattern in plan))


def fit_repeat_counts(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return length triples that exactly fill a sequence, and the repeat counts that best fit the histogram.

    A length of 0 marks an unused slot. There are about capacity^2 / 12 triples and most have a repeat count of
    zero, so the solver maintains a working set. Each sweep scans all triples, adds the one with the steepest
    gradient for each length, and solves the problem on the working set. Residuals are weighted by piece length,
    since short pieces are easy to pack afterwards.
    """
    weights = np.arange(len(histogram)) / (len(histogram) - 1)
    triples = np.zeros((0, 3), np.int64)
    repeats = np.zeros(0)
    for _ in range(_NUM_SWEEPS):
        working_set = Counter(dict(zip(map(tuple, triples.tolist()), repeats)))
        steps = _select_steepest_triples(
            histogram,
            weights,
            histogram - _count_pieces_by_length(triples, repeats, len(histogram)),
        )
        if not steps:
            break
        working_set.update(steps)
        triples = np.array(list(working_set))
        repeats = _projected_gradient_descent(
            histogram, weights, triples, np.array(list(working_set.values()))
        )
        triples = triples[repeats > 0]
        repeats = repeats[repeats > 0]
    return triples, repeats


def _count_pieces_by_length(
    triples: np.ndarray, repeats: np.ndarray, histogram_size: int
) -> np.ndarray:
    return np.bincount(triples.ravel(), np.repeat(repeats, 3), histogram_size).astype(
        float
    )


def _select_steepest_triples(
    histogram: np.ndarray, weights: np.ndarray, residuals: np.ndarray
) -> Counter:
    """Take one exact coordinate descent step on the best triple for each length, longest first."""
    capacity, steps = len(histogram) - 1, Counter()
    gains = np.where(histogram > 0, weights * residuals, -np.inf)
    gains[0] = 0
    for length in np.flatnonzero(histogram)[::-1].tolist():
        free_space = capacity - length
        second_length = int(np.argmax(gains[: free_space + 1] + gains[free_space::-1]))
        triple = tuple(
            sorted((length, second_length, free_space - second_length), reverse=True)
        )
        gain = sum(gains[piece_length] for piece_length in triple)
        if gain > _MIN_IMPROVEMENT:
            step = gain / sum(
                weights[piece_length] * triple.count(piece_length)
                for piece_length in triple
            )
            steps[triple] += step
            for piece_length in triple:
                gains[piece_length] -= weights[piece_length] * step
    return steps


def _projected_gradient_descent(
    histogram: np.ndarray, weights: np.ndarray, triples: np.ndarray, repeats: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent, keeping repeat counts non-negative (Beck and Teboulle, 2009)."""
    size = len(histogram)
    lookahead = repeats
    slot_lengths = np.ascontiguousarray(triples.T)
    curvature = (
        weights * _count_pieces_by_length(triples, np.ones(len(triples)), size)
    )[slot_lengths].sum(axis=0)
    for step in range(_STEPS_PER_SWEEP):
        gains = (
            weights * (histogram - _count_pieces_by_length(triples, lookahead, size))
        )[slot_lengths].sum(axis=0)
        previous = repeats
        repeats = np.maximum(lookahead + gains / curvature, 0)
        lookahead = repeats + step / (step + 3) * (repeats - previous)
    return repeats


def _build_packing_plan(
    histogram: np.ndarray, triples: np.ndarray, repeats: np.ndarray
) -> list[PackingPattern]:
    """Apply each triple up to its fitted count, limited by the available pieces, then pack the residual pieces."""
    remaining, plan = histogram.tolist(), []
    for triple, fitted_count in zip(triples.tolist(), repeats.tolist()):
        runs = tuple(Counter(filter(None, triple)).items())
        if count := min(
            int(fitted_count),
            *(remaining[length] // multiplicity for length, multiplicity in runs),
        ):
            plan.append(PackingPattern(runs, count))
            for length, multiplicity in runs:
                remaining[length] -= multiplicity * count
    return plan + best_fit_decreasing(remaining)


def best_fit_decreasing(histogram: list[int]) -> list[PackingPattern]:
    """Run best-fit decreasing bin packing, processing identical sequences as a group."""
    capacity = len(histogram) - 1
    groups: list[tuple[int, PackingPattern]] = []
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            best_index = bisect_left(groups, (length,))
            free_space, (runs, count) = (
                groups.pop(best_index)
                if best_index < len(groups)
                else (capacity, ((), remaining))
            )
            multiplicity = min(free_space // length, remaining)
            num_filled = min(count, remaining // multiplicity)
            insort(
                groups,
                (
                    free_space - multiplicity * length,
                    PackingPattern((*runs, (length, multiplicity)), num_filled),
                ),
            )
            if runs and num_filled < count:
                insort(groups, (free_space, PackingPattern(runs, count - num_filled)))
            remaining -= multiplicity * num_filled
    return [pattern for _, pattern in groups]
