"""Elastic net (Zou and Hastie, 2005), solved exactly from sufficient statistics computed in a single pass."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfrank.models.examples import Examples
from shelfrank.models.ridge import Moments, RidgeModel, compute_moments


@dataclass(frozen=True)
class ElasticNet:
    """Minimises mean squared error plus `l1` times the L1 norm and `l2` times the squared L2 norm of the coefficients.

    Features are not scaled and the intercept is not penalised. `l2` must be positive to guarantee a unique solution.
    """

    l1: float = 0.001
    l2: float = 0.001

    def __post_init__(self):
        if self.l1 < 0 or self.l2 <= 0:
            raise ValueError("l1 must not be negative, and l2 must be positive")

    def fit(self, examples: Examples) -> RidgeModel:
        return self.fit_moments(*compute_moments(examples.train, examples.names))

    def fit_moments(self, moments: Moments) -> RidgeModel:
        def solve_coefficients(xtx: np.ndarray, xty: np.ndarray) -> np.ndarray:
            hessian = xtx / moments.rows + self.l2 * np.eye(len(xtx))
            return _feature_sign_search(hessian, xty / moments.rows, self.l1 / 2)

        return moments.linear_model(solve_coefficients)

    def load(self, state: dict) -> RidgeModel:
        return RidgeModel(**state)


def _feature_sign_search(
    hessian: np.ndarray, target: np.ndarray, threshold: float
) -> np.ndarray:
    """Minimise w'Hw / 2 - target'w + threshold |w|, where H is `hessian`, by feature-sign search (Lee et al., 2006).

    With fixed signs this is a linear system. Coefficients enter the active set one at a time and are removed if
    they would change sign. Each iteration lowers the objective, so a sign pattern repeats only because of rounding
    error at the minimum.
    """
    weights = np.zeros(len(target))
    signs = np.zeros(len(target))
    seen_signs = set()
    while signs.tobytes() not in seen_signs:
        seen_signs.add(signs.tobytes())
        neg_gradient = (target - hessian @ weights) * (signs == 0)
        entering_index = np.abs(neg_gradient).argmax()
        if abs(neg_gradient[entering_index]) <= threshold:
            break
        signs[entering_index] = np.sign(neg_gradient[entering_index])
        while True:
            active = np.flatnonzero(signs)
            candidate = np.zeros(len(target))
            candidate[active] = np.linalg.solve(
                hessian[np.ix_(active, active)], (target - threshold * signs)[active]
            )
            sign_flips = np.flatnonzero(candidate * signs < 0)
            if not len(sign_flips):
                weights = candidate
                break
            step_sizes = weights[sign_flips] / (weights - candidate)[sign_flips]
            weights += step_sizes.min() * (candidate - weights)
            weights[sign_flips[step_sizes.argmin()]] = signs[
                sign_flips[step_sizes.argmin()]
            ] = 0
    return weights
