"""Flat-array representation of a model's trees for vectorized traversal.

This module is pickled by value, so executors do not need the package installed.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF = -1


class Forest(NamedTuple):
    """Trees stored as parallel arrays with one entry per node. ``roots`` maps provider and fold to a root index.

    ``feature`` is an index into ``features``, or ``LEAF``. A node's right child is at index ``right`` and its left
    child at ``right - 1``. A NaN ``threshold`` sends every row right; a leaf has one and is its own right child.
    """

    features: list[str]
    n_folds: int
    roots: Mapping[str, Mapping[int, int]]
    node_no: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    right: np.ndarray
    n_rows: np.ndarray
    score: np.ndarray
    prob: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Table, features: list[str], n_folds: int) -> Forest:
        """Build a forest from a node table.

        Raises ValueError on missing nodes or unknown features, since such a model cannot score every attempt.
        """
        nodes = nodes.sort_by(
            [(name, "ascending") for name in ("psp", "fold", "node_no")]
        )
        nodes = nodes.take(_find_run_starts(nodes, "psp", "fold", "node_no"))
        node_no = nodes["node_no"].to_numpy()
        is_split = nodes["feature"].is_valid().to_numpy()
        feature = (
            pc.index_in(nodes["feature"], pa.array(features)).fill_null(LEAF).to_numpy()
        )

        roots = {}
        right = np.arange(len(nodes), dtype=np.int32)
        for start, end in pairwise(
            [*_find_run_starts(nodes, "psp", "fold").tolist(), len(nodes)]
        ):
            psp = nodes["psp"][start].as_py()
            fold = nodes["fold"][start].as_py()
            tree_node_nos = node_no[start:end]
            splits = start + np.flatnonzero(is_split[start:end])
            left_node_nos = 2 * node_no[splits].astype(np.int64)
            missing_nodes = np.setdiff1d(
                np.concatenate([[1], left_node_nos, left_node_nos + 1]), tree_node_nos
            )
            unknown_features = (
                nodes["feature"].take(splits[feature[splits] == LEAF]).unique()
            )
            errors = [f"node {n} is missing" for n in missing_nodes] + [
                f"feature {name} is unknown" for name in unknown_features
            ]
            if errors:
                raise ValueError(f"tree {fold} of {psp} is broken: {', '.join(errors)}")
            right[splits] = start + np.searchsorted(tree_node_nos, left_node_nos + 1)
            roots.setdefault(psp, {})[fold] = start + int(
                np.searchsorted(tree_node_nos, 1)
            )

        # Spark orders NaN above all numbers, so map it to infinity. Only null thresholds become NaN here.
        threshold = pc.if_else(
            pc.is_nan(nodes["threshold"]), np.inf, nodes["threshold"]
        ).to_numpy()
        threshold = np.where(is_split, threshold, np.nan)
        node_stats = (nodes[name].to_numpy() for name in ("n_rows", "score", "prob"))
        return cls(
            features, n_folds, roots, node_no, feature, threshold, right, *node_stats
        )

    @property
    def providers(self) -> list[str]:
        """Providers with at least one fold tree available for prediction."""
        return [psp for psp in self.roots if self.predicting_roots(psp)]

    @property
    def used_features(self) -> list[str]:
        return [
            self.features[idx] for idx in np.unique(self.feature[self.feature != LEAF])
        ]

    def predicting_roots(self, psp: str) -> list[int]:
        return [
            root for fold, root in self.roots[psp].items() if 0 <= fold < self.n_folds
        ]

    def values(self, columns: Mapping[str, pa.Array], n_rows: int) -> np.ndarray:
        """Build the feature matrix with one row per attempt. Missing features default to 0 and nulls become NaN."""
        values = np.zeros((n_rows, len(self.features)))
        for name, column in columns.items():
            values[:, self.features.index(name)] = column.to_numpy(zero_copy_only=False)
        return values

    def leaves(self, values: np.ndarray, roots: Sequence[int]) -> np.ndarray:
        """Return the leaf index for each row of ``values`` and each root, traversing all trees level by level."""
        node_idx = np.tile(np.array(roots, np.intp), (len(values), 1))
        row_offsets = np.arange(len(values))[:, None] * len(self.features)
        while (feature := self.feature.take(node_idx)).max(initial=LEAF) != LEAF:
            node_idx = np.subtract(
                self.right.take(node_idx),
                values.take(row_offsets + feature) <= self.threshold.take(node_idx),
                out=node_idx,
            )
        return node_idx

    def probability(self, values: np.ndarray, psp: str) -> np.ndarray:
        """Return the mean ``prob`` across the provider's fold trees, summing in fold order."""
        roots = self.predicting_roots(psp)
        return sum(self.prob.take(self.leaves(values, roots).T)) / len(roots)


def group_rows_by_value(
    column: pa.Array, allowed_values
) -> list[tuple[object, np.ndarray]]:
    """Return (value, row indices) for each of ``allowed_values`` that occurs in ``column``."""
    matched_values = [
        value for value in column.unique() if value.as_py() in allowed_values
    ]
    return [
        (value.as_py(), np.flatnonzero(pc.equal(column, value).fill_null(False)))
        for value in matched_values
    ]


def _find_run_starts(table: pa.Table, *columns: str) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal values in ``columns``."""
    is_run_start = np.arange(len(table)) == 0
    for name in columns:
        is_run_start[1:] |= pc.not_equal(table[name][1:], table[name][:-1]).to_numpy()
    return np.flatnonzero(is_run_start)
