"""Simple, unoptimized reference implementations of the library's algorithms."""

from __future__ import annotations

import csv
import io
import re

import numpy as np

from shelfrank.functions.stemming import STEP_1A, STEP_2, STEP_3, STEP_4


def _consonant_vowel_pattern(word: str) -> str:
    pattern = ""
    for letter in word:
        pattern += (
            "v" if letter in "aeiou" or letter == "y" and pattern.endswith("c") else "c"
        )
    return pattern


def _porter_measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _ends_with_cvc(word: str) -> bool:
    return _consonant_vowel_pattern(word).endswith("cvc") and word[-1] not in "wxy"


def _replace_suffix(word: str, replacements: dict[str, str], min_measure: int) -> str:
    suffix = max(
        (suffix for suffix in replacements if word.endswith(suffix)),
        key=len,
        default=None,
    )
    stem = word.removesuffix(suffix or "")
    if (
        suffix is None
        or _porter_measure(stem) < min_measure
        or suffix == "ion"
        and not stem.endswith(("s", "t"))
    ):
        return word
    return stem + replacements[suffix]


def porter_stem(word: str) -> str:
    if len(word) < 3:
        return word
    word = _replace_suffix(word, STEP_1A, 0)
    stem = re.sub(r"(ed|ing)\Z", "", word)
    if word.endswith("eed"):
        word = _replace_suffix(word, {"eed": "ee"}, 1)
    elif stem != word and "v" in _consonant_vowel_pattern(stem):
        if (
            stem.endswith(("at", "bl", "iz"))
            or _porter_measure(stem) == 1
            and _ends_with_cvc(stem)
        ):
            word = stem + "e"
        elif (
            _consonant_vowel_pattern(stem).endswith("cc")
            and stem[-1] == stem[-2]
            and stem[-1] not in "lsz"
        ):
            word = stem[:-1]
        else:
            word = stem
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    word = _replace_suffix(
        _replace_suffix(_replace_suffix(word, STEP_2, 1), STEP_3, 1), STEP_4, 2
    )
    if word.endswith("e") and _porter_measure(word) > _ends_with_cvc(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _porter_measure(word) > 1 else word


def lcs_length(first: str, second: str) -> int:
    """Return the length of the longest common subsequence, using standard dynamic programming."""
    previous = [0] * (len(second) + 1)
    for char in first:
        row = [0]
        for column, other_char in enumerate(second):
            row.append(
                previous[column] + 1
                if char == other_char
                else max(previous[column + 1], row[column])
            )
        previous = row
    return previous[-1]


def window_lengths(pattern: str, text: str) -> np.ndarray:
    """Return the `lcs_length` of `pattern` and each same-length window of `text`, using one DP table per window."""
    windows = np.lib.stride_tricks.sliding_window_view(
        np.array([ord(char) for char in text]), len(pattern)
    )
    previous = np.zeros((len(pattern) + 1, len(windows)), np.int16)
    for char in pattern:
        extended = np.maximum(previous[1:], previous[:-1] + (windows.T == ord(char)))
        previous[1:] = np.maximum.accumulate(extended, axis=0)
    return previous[-1]


def edit_ratios(first: str | None, second: str | None) -> tuple:
    if first is None or second is None:
        return None, None
    shorter, longer = sorted((first, second), key=len)
    if not shorter:
        return (float(not longer),) * 2
    full_score = round(200 * lcs_length(shorter, longer) / (len(shorter) + len(longer)))
    return (
        full_score / 100,
        round(100 * int(window_lengths(shorter, longer).max()) / len(shorter)) / 100,
    )


def word_similarity(first: str, second: str) -> float:
    return 2 * lcs_length(first, second) / (len(first) + len(second))


def components(nodes: list, has_edge) -> list[set]:
    groups: list[set] = []
    for node in nodes:
        adjacent_groups = [
            group for group in groups if any(has_edge(node, other) for other in group)
        ]
        groups = [group for group in groups if group not in adjacent_groups] + [
            {node}.union(*adjacent_groups)
        ]
    return groups


def parse_csv_records(
    content: bytes, encoding: str | None, type_codes: str
) -> list[tuple | str]:
    """Return each record's typed values or rejection reason. Codes: I/i required/optional integer, N float, s string."""
    text = content.decode("utf-8" if encoding == "UTF-8" else "latin-1").replace(
        "\r\n", "\n"
    )
    records = [
        record for record in csv.reader(io.StringIO(text, newline="\n")) if record
    ]
    return [_cast_record(record, type_codes) for record in records[1:]]


def _cast_record(record: list[str], type_codes: str) -> tuple | str:
    if len(record) != len(type_codes):
        return "wrong_width"
    values = []
    for field, type_code in zip(record, type_codes):
        if type_code == "s" or type_code == "i" and not field:
            values.append(field or None)
        elif type_code == "N" and re.fullmatch(r"[0-9]+(\.[0-9]+)?", field):
            values.append(float(field))
        elif (
            type_code != "N"
            and re.fullmatch("-?[0-9]+", field)
            and -(2**63) <= int(field) < 2**63
        ):
            values.append(int(field))
        else:
            return "bad_number"
    return tuple(values)


def fit_ridge(
    features: np.ndarray, labels: np.ndarray, penalty: float = 0.1
) -> tuple[np.ndarray, float]:
    """Return ridge coefficients and intercept, using least squares on a design matrix augmented with the L2 penalty."""
    num_features = features.shape[1]
    design = np.vstack(
        [
            np.column_stack([features, np.ones(len(features))]),
            penalty**0.5 * np.eye(num_features, num_features + 1),
        ]
    )
    solution = np.linalg.lstsq(design, np.append(labels, np.zeros(num_features)))[0]
    return solution[:-1], solution[-1]


def rmse(predictions: np.ndarray, labels: np.ndarray) -> float:
    return float(np.sqrt(np.mean((predictions - labels) ** 2)))


def predict_boosted_stumps(
    features: np.ndarray, labels: np.ndarray, is_train: np.ndarray, num_trees: int
) -> list[np.ndarray]:
    """Return predictions for all rows after 0 to `num_trees` stumps, each fitted by exhaustive split search."""
    split_masks = []
    for column in features.T:
        values = np.unique(column[is_train])
        split_masks += [
            column <= threshold for threshold in (values[:-1] + values[1:]) / 2
        ]
    train_left = np.array(split_masks)[:, is_train].astype(float)
    staged_predictions = [np.full(len(labels), labels[is_train].mean())]
    for _ in range(num_trees):
        residuals = (labels - staged_predictions[-1])[is_train]
        gains = sum(
            (mask @ residuals) ** 2 / mask.sum(axis=1)
            for mask in (train_left, 1 - train_left)
        )
        best_mask = split_masks[gains.argmax()]
        means = (residuals[mask[is_train]].mean() for mask in (best_mask, ~best_mask))
        staged_predictions.append(
            staged_predictions[-1] + 0.1 * np.where(best_mask, *means)
        )
    return staged_predictions


def find_best_split(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    min_leaf_weight: int = 1,
) -> tuple:
    """Return the largest reduction in weighted squared error over all midpoint splits, and its left-child mask."""

    def compute_squared_error(node_weights: np.ndarray) -> float:
        return node_weights @ (labels - np.average(labels, weights=node_weights)) ** 2

    best = (0.0, None)
    for column in features.T:
        values = np.unique(column[weights > 0])
        for left_mask in (
            column <= threshold for threshold in (values[:-1] + values[1:]) / 2
        ):
            child_weights = weights * left_mask, weights * ~left_mask
            if min(map(np.sum, child_weights)) >= min_leaf_weight:
                best = max(
                    best,
                    (
                        compute_squared_error(weights)
                        - sum(map(compute_squared_error, child_weights)),
                        left_mask,
                    ),
                    key=lambda split: split[0],
                )
    return best


def predict_regression_tree(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, depth: int
) -> np.ndarray:
    """Return predictions for all rows from a regression tree grown with `find_best_split`."""
    left_mask = find_best_split(features, labels, weights)[1] if depth else None
    if left_mask is None:
        return np.full(len(labels), np.average(labels, weights=weights))
    child_predictions = (
        predict_regression_tree(features, labels, weights * mask, depth - 1)
        for mask in (left_mask, ~left_mask)
    )
    return np.where(left_mask, *child_predictions)


def fit_isotonic(
    values: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and their non-decreasing fit, using the pool adjacent violators algorithm."""
    knots, knot_indices, counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    pools = []
    for pool in np.column_stack(
        [np.bincount(knot_indices, labels), counts, np.ones(len(knots))]
    ):
        while pools and pools[-1][0] / pools[-1][1] > pool[0] / pool[1]:
            pool = pool + pools.pop()
        pools.append(pool)
    return knots, np.concatenate(
        [
            np.full(int(num_knots), label_sum / num_rows)
            for label_sum, num_rows, num_knots in pools
        ]
    )


def min_transport_cost(
    cost: np.ndarray, supply: np.ndarray, demand: np.ndarray
) -> float:
    """Return the exact optimal transport cost from `supply` to `demand`, using successive shortest paths."""
    supply = supply.astype(float)
    demand = demand.astype(float)
    flow = np.zeros(cost.shape)
    while supply.max() > 1e-12:
        source_dist = np.where(supply > 1e-12, 0.0, np.inf)
        source_parent = np.full(len(supply), -1)
        target_dist = np.full(len(demand), np.inf)
        target_parent = np.full(len(demand), -1)
        for _ in range(len(supply) + 1):
            forward = source_dist[:, None] + cost
            improved = forward.min(axis=0) < target_dist - 1e-12
            target_dist[improved], target_parent[improved] = (
                forward.min(axis=0)[improved],
                forward.argmin(axis=0)[improved],
            )
            backward = np.where(flow > 1e-15, target_dist - cost, np.inf)
            improved = backward.min(axis=1) < source_dist - 1e-12
            source_dist[improved], source_parent[improved] = (
                backward.min(axis=1)[improved],
                backward.argmin(axis=1)[improved],
            )
        sink = np.where(demand > 1e-15, target_dist, np.inf).argmin()
        forward_edges, backward_edges = [(target_parent[sink], sink)], []
        while (target := source_parent[forward_edges[-1][0]]) >= 0:
            backward_edges.append((forward_edges[-1][0], target))
            forward_edges.append((target_parent[target], target))
        amount = min(
            supply[forward_edges[-1][0]],
            demand[sink],
            *(flow[edge] for edge in backward_edges),
        )
        for edge in forward_edges:
            flow[edge] += amount
        for edge in backward_edges:
            flow[edge] -= amount
        supply[forward_edges[-1][0]] -= amount
        demand[sink] -= amount
    return float((flow * cost).sum())
