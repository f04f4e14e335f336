"""Vectorized replay of a batch of sessions. Each step processes only the sessions that are still active.

The module is pickled by value, so executors do not need the package installed.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from payroute.trees.forest import Forest

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIMULATION_RESULTS_TYPE = """array<struct<opportunity_cost: double, success: boolean, n_attempts: bigint, n_from_log: bigint,
    total_cost: double, expected_bv: double, route: array<string>>>"""


class Policy(NamedTuple):
    """A ``Router`` as arrays indexed by candidate. ``history`` holds the feature increments after a failed attempt."""

    candidates: list[str]
    success_fees: np.ndarray
    failure_fees: np.ndarray
    history: np.ndarray
    basket: float
    margin: float
    tie: float

    def values(self, probs: np.ndarray, costs: np.ndarray) -> np.ndarray:
        """Compute business values in the same operation order as ``Router.values``, for bit-identical results."""
        fees = probs * self.success_fees + (1 - probs) * self.failure_fees
        return (
            probs * self.basket * self.margin
            - fees
            - (1 - probs) * costs[:, None] * self.basket
        )

    def best(self, bvs: np.ndarray) -> np.ndarray:
        """Return each row's best candidate index, like ``Router.best``. As in Spark, NaN ranks above all numbers."""
        return (
            (bvs >= bvs.max(axis=1, keepdims=True) - self.tie) | np.isnan(bvs)
        ).argmax(axis=1)


def simulate_sessions(
    forest: Forest,
    policy: Policy,
    costs: np.ndarray,
    features: np.ndarray,
    logged_steps: pa.Array,
    draws: pa.Array,
) -> pa.Array:
    """Simulate each session at each of ``costs``, returning one ``SIMULATION_RESULTS_TYPE`` array per session.

    ``draws`` has one random value per logged step. Simulations of a session that have taken the same route
    so far share a branch, which is scored once.
    """
    n_steps = logged_steps.value_lengths().to_numpy()
    logged_pick, logged_success = np.divmod(
        logged_steps.flatten().fill_null(-2).to_numpy(), 2
    )
    flat_draws = draws.flatten().to_numpy()
    step_offsets = np.cumsum(n_steps) - n_steps

    session = np.repeat(np.arange(len(features)), len(costs))
    cost = np.tile(costs, len(features))
    success, n_attempts, n_from_log, total_cost, expected_bv = (
        np.zeros(len(session), dtype)
        for dtype in (bool, np.int64, np.int64, float, float)
    )
    active, branch, steps = np.arange(len(session)), session, []
    while len(active):
        probs = np.transpose(
            [
                forest.probability(features, psp).take(branch)
                for psp in policy.candidates
            ]
        )
        bvs = policy.values(probs, cost[active])
        pick = policy.best(bvs)
        row = np.arange(len(active))
        log_idx = step_offsets[session[active]] + len(steps)
        matches_log = logged_pick[log_idx] == pick
        success[active] = succeeds = ~np.where(
            matches_log,
            logged_success[log_idx] == 0,
            flat_draws[log_idx] >= probs[row, pick],
        )
        n_attempts[active] += 1
        n_from_log[active] += matches_log
        total_cost[active] += np.where(
            succeeds, policy.success_fees[pick], policy.failure_fees[pick]
        )
        expected_bv[active] += bvs[row, pick]
        steps.append((active, pick))

        should_retry = ~succeeds & (len(steps) < n_steps[session[active]])
        branch_keys, branch = np.unique(
            (branch * len(policy.candidates) + pick)[should_retry], return_inverse=True
        )
        parent_branch, failed_candidate = np.divmod(branch_keys, len(policy.candidates))
        active, features = (
            active[should_retry],
            features[parent_branch] + policy.history[failed_candidate],
        )

    route_offsets = np.concatenate([[0], np.cumsum(n_attempts)])
    picks = np.empty(route_offsets[-1], np.int64)
    for step, (active, pick) in enumerate(steps):
        picks[route_offsets[active] + step] = pick
    route = pa.ListArray.from_arrays(
        route_offsets, pa.array(policy.candidates).take(picks)
    )
    results = pa.StructArray.from_arrays(
        [cost, success, n_attempts, n_from_log, total_cost, expected_bv, route],
        [
            "opportunity_cost",
            "success",
            "n_attempts",
            "n_from_log",
            "total_cost",
            "expected_bv",
            "route",
        ],
    )
    return pa.ListArray.from_arrays(len(costs) * np.arange(len(n_steps) + 1), results)
