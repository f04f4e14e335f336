"""Calibrate class-balanced tree scores into success probabilities.

Class balancing inflates a tree's scores, and routing converts them to monetary values, so they must be
calibrated on held-out attempts. Spark has already aggregated those attempts into two counts per leaf, so
each tree's calibration curve is fitted to at most one point per leaf. Trees are calibrated in parallel.

This module is pickled by value, so executors do not need the package installed.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_NEWTON_STEPS = 200


def isotonic_curve(
    scores: np.ndarray, n: np.ndarray, successes: np.ndarray, at: np.ndarray
) -> np.ndarray:
    """Fit a least-squares isotonic regression to the counts at ascending ``scores`` and evaluate it on ``at``.

    The curve is non-decreasing, linear between the scores and constant outside their range.
    """
    pools = []
    for pool in np.column_stack([successes, n, np.ones(len(n))]):
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pooled_successes, pooled_n, pool_sizes = np.transpose(pools)
    return np.interp(
        at, scores, np.repeat(pooled_successes / pooled_n, pool_sizes.astype(int))
    )


def sigmoid_curve(
    scores: np.ndarray, n: np.ndarray, successes: np.ndarray, at: np.ndarray
) -> np.ndarray:
    """Fit a sigmoid by minimizing cross-entropy against Platt's (1999) smoothed targets and evaluate it on ``at``."""
    positives = successes.sum()
    negatives = (n - successes).sum()
    weights = n / n.sum()
    target = (
        successes * (positives + 1) / (positives + 2)
        + (n - successes) / (negatives + 2)
    ) / n
    mean_target = weights @ target
    if len(scores) == 1:
        return np.full(len(at), mean_target)

    def build_design_matrix(values: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [(values - weights @ scores) / np.ptp(scores), np.ones(len(values))]
        )

    def predict(values: np.ndarray, coef: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -build_design_matrix(values) @ coef))

    def compute_loss(coef: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, design_matrix @ coef) - target * (design_matrix @ coef)
        )

    design_matrix = build_design_matrix(scores)
    coef = np.array([0, np.log(mean_target / (1 - mean_target))])
    for _ in range(MAX_NEWTON_STEPS):
        fitted = predict(scores, coef)
        hessian = (design_matrix.T * weights * fitted * (1 - fitted)) @ design_matrix
        step = np.linalg.lstsq(
            hessian, design_matrix.T @ (weights * (fitted - target))
        )[0]
        while compute_loss(coef - step) > compute_loss(coef) + 1e-14:
            step /= 2
        coef -= step
        if np.abs(step).max() < 1e-12:
            break
    return predict(at, coef)


CURVES = {"isotonic": isotonic_curve, "sigmoid": sigmoid_curve}


def calibrate(nodes: DataFrame, method: str, output_col: str = "prob") -> DataFrame:
    """Add ``output_col`` with each node's ``score`` calibrated against its tree's held-out counts.

    Trees are keyed by ``psp`` and ``fold``. The column is null for trees with no held-out attempts.
    """
    fit_curve = CURVES[method]

    def calibrate_tree(tree: pa.Table) -> pa.Table:
        scores, n, successes = (
            tree[column].to_numpy() for column in ("score", "held_rows", "held_success")
        )
        is_observed_leaf = tree["feature"].is_null().to_numpy() & (n > 0)
        if not is_observed_leaf.any():
            return tree.append_column(output_col, pa.nulls(len(tree), pa.float64()))
        unique_scores, score_idx = np.unique(
            scores[is_observed_leaf], return_inverse=True
        )
        counts = np.bincount(score_idx, n[is_observed_leaf]), np.bincount(
            score_idx, successes[is_observed_leaf]
        )
        return tree.append_column(
            output_col, pa.array(fit_curve(unique_scores, *counts, at=scores))
        )

    return nodes.groupBy("psp", "fold").applyInArrow(
        calibrate_tree, StructType(list(nodes.schema)).add(output_col, "double")
    )
