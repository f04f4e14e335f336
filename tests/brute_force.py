"""Naive single-node reference implementations used to verify the library's results."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import timedelta
from fractions import Fraction

import numpy as np

from payroute import DEFAULTS, TreeLimits
from tests.made_up import Attempt


def sessions(
    attempts: Iterable[Attempt], gap_seconds: int = 600
) -> dict[str, list[Attempt]]:
    by_key = defaultdict(list)
    for row in attempts:
        if None not in row and row.success in (0, 1) and row.secured_3d in (0, 1):
            by_key[f"{row.amount:.2f}_{row.country}_{row.card}"].append(row)
    sessions_by_id = {}
    for key, rows in by_key.items():
        session = []
        for row in sorted(rows, key=lambda row: (row.tmsp, row.tx_id)):
            if not session or row.tmsp - session[-1].tmsp > timedelta(
                seconds=gap_seconds
            ):
                session = sessions_by_id[f"{key}_{row.tmsp:%Y%m%d_%H%M%S}"] = []
            session.append(row)
    return sessions_by_id


def build_feature_rows(attempts: Iterable[Attempt]) -> list[tuple]:
    rows = []
    for session_id, session in sessions(attempts).items():
        for index, row in enumerate(session):
            hour, prior_attempts = row.tmsp.hour, session[:index]
            flags = [
                row.tmsp.weekday() > 4,
                hour < 7,
                7 <= hour < 13,
                13 <= hour < 19,
                hour >= 19,
            ]
            flags += [row.country == name for name in DEFAULTS.countries]
            flags += [row.card == name for name in DEFAULTS.cards]
            static = [
                row.amount,
                row.secured_3d,
                hour,
                row.tmsp.weekday(),
                row.tmsp.day,
                *map(int, flags),
            ]
            history = [index, sum(1 - attempt.success for attempt in prior_attempts)]
            history += [
                sum(attempt.psp == psp for attempt in prior_attempts)
                for psp in DEFAULTS.providers
            ]
            rows.append(
                (
                    session_id,
                    index + 1,
                    row.tx_id,
                    row.tmsp,
                    row.psp,
                    row.success,
                    *static,
                    *history,
                )
            )
    return rows


def apply_updates(
    attempts: Iterable[Attempt], updates: Iterable[Sequence]
) -> list[Attempt]:
    latest_by_tx_id = {row.tx_id: row for row in attempts}
    for update in sorted(updates, key=lambda update: (update[1], update[0])):
        latest_by_tx_id[update[2]] = Attempt(*update[2:])
    return list(latest_by_tx_id.values())


def candidate_splits(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, min_leaf: int
) -> list[tuple[float, int, float]]:
    """Return (Gini impurity, feature, threshold) for every valid split, ordered by feature and threshold."""
    splits = []
    for feature, column in enumerate(x.T):
        values = np.unique(column)
        thresholds = (values[:-1] + values[1:]) / 2
        left_mask = column <= thresholds[:, None]
        impurity = 0
        for mask in (left_mask, ~left_mask):
            positive_rate = (mask @ (weights * y)) / (mask @ weights)
            impurity = (
                impurity
                + 2
                * positive_rate
                * (1 - positive_rate)
                * (mask @ weights)
                / weights.sum()
            )
        is_valid = (
            np.minimum(left_mask.sum(axis=1), (~left_mask).sum(axis=1)) >= min_leaf
        )
        splits += [
            (float(impurity[i]), feature, float(thresholds[i]))
            for i in np.flatnonzero(is_valid)
        ]
    return splits


def select_best_split(candidates: list[tuple]) -> tuple | None:
    best = min(candidates, default=None)
    return next((split for split in candidates if split[0] <= best[0] + 1e-12), None)


def tree(
    x: np.ndarray, y: np.ndarray, limits: TreeLimits, balanced: bool = True
) -> dict[int, tuple]:
    """Fit a decision tree and map each node ID to (depth, feature name, threshold, rows, successes, score)."""
    class_weights = [
        Fraction(len(y), 2 * int((y == label).sum())) if balanced else Fraction(1)
        for label in (0, 1)
    ]
    sample_weights = np.array(class_weights, dtype=float)[y]
    nodes = {}

    def build_subtree(node_id: int, depth: int, rows: np.ndarray) -> None:
        n_pos = int(y[rows].sum())
        split = None
        if (
            0 < n_pos < len(rows)
            and depth < limits.max_depth
            and len(rows) >= limits.min_samples_split
        ):
            split = select_best_split(
                candidate_splits(
                    x[rows], y[rows], sample_weights[rows], limits.min_samples_leaf
                )
            )
        score = float(
            class_weights[1]
            * n_pos
            / (class_weights[1] * n_pos + class_weights[0] * (len(rows) - n_pos))
        )
        nodes[node_id] = (
            depth,
            split and DEFAULTS.features[split[1]],
            split and split[2],
            len(rows),
            n_pos,
            score,
        )
        if split:
            left_mask = x[rows, split[1]] <= split[2]
            build_subtree(2 * node_id, depth + 1, rows[left_mask])
            build_subtree(2 * node_id + 1, depth + 1, rows[~left_mask])

    build_subtree(1, 0, np.arange(len(y)))
    return nodes


def predict_leaf_numbers(nodes: dict[int, tuple], x: np.ndarray) -> list[int]:
    def find_leaf(values: np.ndarray, node_id: int = 1) -> int:
        _, feature, threshold, *_ = nodes[node_id]
        if feature is None:
            return node_id
        return find_leaf(
            values,
            2 * node_id + int(values[DEFAULTS.features.index(feature)] > threshold),
        )

    return [find_leaf(values) for values in x]


def predict_scores(nodes: dict[int, tuple], x: np.ndarray) -> np.ndarray:
    return np.array([nodes[node_id][-1] for node_id in predict_leaf_numbers(nodes, x)])


def auc(score: np.ndarray, y: np.ndarray) -> float | None:
    """Compute ROC AUC by comparing the scores of all positive-negative pairs."""
    differences = np.subtract.outer(score[y == 1], score[y == 0])
    return float((np.sign(differences).mean() + 1) / 2) if differences.size else None


def isotonic(score: np.ndarray, y: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Fit isotonic regression using the max-min formula and calibrate the scores in `at`."""
    points = np.unique(score)
    fitted = [
        max(
            min(y[(score >= lo) & (score <= hi)].mean() for hi in points[index:])
            for lo in points[: index + 1]
        )
        for index in range(len(points))
    ]
    return np.interp(at, points, fitted)


def two_sided_p_value(t: float, dof: int) -> float:
    """Compute the p-value by integrating the Student's t tail, substituting t = sqrt(dof) * tan(angle)."""
    angles = np.linspace(math.atan(abs(t) / math.sqrt(dof)), math.pi / 2, 1_000_001)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    return float(2 * scale * np.trapezoid(np.cos(angles) ** (dof - 1), angles))


def sigmoid(score: np.ndarray, y: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Apply Platt scaling to `at`, bisecting for the slope and intercept where the cross-entropy gradient is zero."""
    target = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))

    def predict(x: np.ndarray, slope: float, intercept: float) -> np.ndarray:
        return (1 + np.tanh((slope * (x - score.mean()) + intercept) / 2)) / 2

    def bisect(increasing_fn: Callable[[float], float]) -> float:
        low, high = -1000.0, 1000.0
        for _ in range(55):
            low, high = (
                (low, (low + high) / 2)
                if increasing_fn((low + high) / 2) > 0
                else ((low + high) / 2, high)
            )
        return low

    def fit_intercept(slope: float) -> float:
        return bisect(
            lambda intercept: (predict(score, slope, intercept) - target).sum()
        )

    slope = (
        bisect(
            lambda slope: score @ (predict(score, slope, fit_intercept(slope)) - target)
        )
        if np.ptp(score)
        else 0
    )
    return predict(at, slope, fit_intercept(slope))
