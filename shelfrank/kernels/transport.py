"""Batched word mover's distance (Kusner et al., 2015) with a guaranteed error bound.

Sinkhorn scaling (Cuturi, 2013) updates a transport plan and dual potentials together. The potentials give a lower
bound on the distance and the plan an upper bound. A pair has converged once the duality gap is within tolerance.
"""

from __future__ import annotations

import numpy as np

from shelfrank.kernels.arrays import group_indices_by_key
from shelfrank.kernels.lexicon import BagsOfWords

_MAX_DISTANCE = 2.0
_INITIAL_EPSILON = 0.08
_ITERATIONS_PER_CHECK = 12
_PADDING_MULTIPLE = 16
_WORDS_PER_CHUNK = 1 << 13


def word_movers_distances(
    left: BagsOfWords, right: BagsOfWords, vectors: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return the distance between each row's two bags of words, or NaN if either is empty. Expects unit vectors."""
    pairs, row_to_pair = np.unique(
        np.array([left.text_of_row, right.text_of_row]), axis=1, return_inverse=True
    )
    sources = _PaddedBags(left)
    targets = _PaddedBags(right)
    heights = sources.sizes[pairs[0]]
    widths = -(-targets.sizes[pairs[1]] // _PADDING_MULTIPLE) * _PADDING_MULTIPLE
    distances = np.full(pairs.shape[1], np.nan)
    for group in group_indices_by_key(heights * (widths.max() + 1) + widths):
        height = heights[group[0]]
        width = widths[group[0]]
        if not (height and width):
            continue
        for chunk in np.array_split(
            group,
            min(len(group), 1 + len(group) * (height + width) // _WORDS_PER_CHUNK),
        ):
            source_words, supply = sources.rows(pairs[0, chunk], height)
            target_words, demand = targets.rows(pairs[1, chunk], width)
            cosines = vectors[source_words] @ vectors[target_words].transpose(0, 2, 1)
            distances[chunk] = _solve_optimal_transport(
                np.sqrt(np.maximum(2 - 2 * cosines, 0)), supply, demand, tolerance
            )
    return distances[row_to_pair.ravel()]


class _PaddedBags:
    """Exposes bags of words as fixed-width rows, padded with zero-weight words."""

    def __init__(self, bags: BagsOfWords):
        self.sizes = np.bincount(bags.texts, minlength=len(bags.totals))
        self._starts = np.cumsum(self.sizes) - self.sizes
        self._words = bags.words
        self._shares = bags.shares

    def rows(self, text_ids: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        valid_mask = np.arange(width) < self.sizes[text_ids, None]
        entry_indices = self._starts[text_ids, None] + np.arange(width) * valid_mask
        return self._words[entry_indices], self._shares[entry_indices] * valid_mask


def _solve_optimal_transport(
    cost: np.ndarray, supply: np.ndarray, demand: np.ndarray, tolerance: float
) -> np.ndarray:
    supply, demand = supply[:, :, None], demand[:, None, :]
    distances, active, potentials = (
        np.empty(len(cost)),
        np.arange(len(cost)),
        np.zeros_like(supply),
    )
    epsilon = _INITIAL_EPSILON
    min_epsilon = tolerance / (2 * np.log(cost.shape[1] + 1))
    while len(active):
        reduced_cost = cost - potentials
        kernel = np.exp(
            (reduced_cost.min(axis=1, keepdims=True) - reduced_cost) / epsilon
        )
        row_scaling = np.ones_like(supply)
        for _ in range(_ITERATIONS_PER_CHECK):
            row_scaling = supply / (kernel @ (demand / (row_scaling.mT @ kernel)).mT)
        plan = row_scaling * kernel * (demand / (row_scaling.mT @ kernel))
        potentials = potentials + epsilon * np.log(row_scaling)

        target_potentials = (cost - potentials).min(axis=1, keepdims=True)
        lower_bound = (supply * potentials).sum(axis=(1, 2)) + (
            demand * target_potentials
        ).sum(axis=(1, 2))
        excess_mass = np.maximum(plan.sum(axis=2, keepdims=True) - supply, 0).sum(
            axis=(1, 2)
        )
        upper_bound = (plan * cost).sum(axis=(1, 2)) + _MAX_DISTANCE * excess_mass
        if not np.isfinite(upper_bound - lower_bound).all():
            raise FloatingPointError("the bounds of a transport cost are not finite")
        distances[active] = np.clip(lower_bound, 0, _MAX_DISTANCE)

        unconverged = upper_bound - lower_bound > tolerance
        active, cost, supply, demand, potentials = (
            x[unconverged] for x in (active, cost, supply, demand, potentials)
        )
        epsilon = max(epsilon / 2, min_epsilon)
    return distances
