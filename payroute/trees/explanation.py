"""Decompose each prediction into exact per-feature Shapley values (Lundberg et al., 2020).

Given a subset of features, a tree follows the row at splits on those features and takes both branches, weighted by
training row fraction, at all other splits. A leaf's weight is then a product with one factor per feature on its path:
for a feature in the subset, 1 if the row meets its conditions and 0 if not; otherwise, the fraction of rows that do.
By Owen's (1972) formula, the Shapley values of this product are polynomial integrals, which Gauss-Legendre quadrature
evaluates exactly with a few points. They depend only on which features' conditions a row fails, so they are computed
once per bitmask of failed features. Within a small subtree, rows with the same incoming bitmask and the same split
decisions are deduplicated and explained once.

This module is pickled by value, so executors do not need the package installed.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from payroute.trees.forest import LEAF, Forest, group_rows_by_value
from payroute.trees.model import SuccessModel
from payroute.trees.scoring import score_known_providers

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Contributions below this magnitude are floating-point noise and are set to 0.
NOISE_TOLERANCE = 1e-10
# Each leaf has a fixed overhead regardless of row count, so tasks process several batches at once.
BATCHES_PER_CHUNK = 8
# Subtrees with at most this many splits produce only a few groups of equivalent rows.
SMALL_SUBTREE_THRESHOLD = 9


def contribution_column(feature: str) -> str:
    return f"c_{feature}"


def explain_predictions(
    features_df: DataFrame, model: SuccessModel, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols``, ``psp``, ``prob``, ``base`` and all contributions for each attempt the model can score.

    ``base`` is the prediction when no features are known. Adding the contributions to it gives ``prob``.
    """
    feature_names = model.forest.features
    used_features = model.forest.used_features
    passthrough_cols = [*keep_cols, "psp", "prob"]
    shap_cols = ["base", *map(contribution_column, feature_names)]
    broadcast_forest = features_df.sparkSession.sparkContext.broadcast(
        tuple(model.forest)
    )

    def explain_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        forest = Forest(*broadcast_forest.value)
        for chunk in map(pa.Table.from_batches, batched(batches, BATCHES_PER_CHUNK)):
            values = forest.values(
                dict(
                    zip(
                        used_features,
                        chunk.columns[len(passthrough_cols) :],
                        strict=True,
                    )
                ),
                len(chunk),
            )
            results = np.empty((len(shap_cols), len(chunk)))
            for psp, row_idx in group_rows_by_value(chunk["psp"], forest.providers):
                results[0, row_idx], results[1:, row_idx] = compute_shapley_values(
                    forest, values[row_idx], psp
                )
            yield from pa.table(
                [*chunk.columns[: len(passthrough_cols)], *results],
                passthrough_cols + shap_cols,
            ).to_batches()

    scored_df = score_known_providers(features_df, model)
    schema = scored_df.selectExpr(
        *passthrough_cols, *(f"double(NULL) AS {name}" for name in shap_cols)
    ).schema
    return scored_df.selectExpr(
        *passthrough_cols, *(f"double({name}) AS _{name}" for name in used_features)
    ).mapInArrow(explain_partition, schema)


def rank_features(contributions_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank each provider's features by mean absolute contribution, starting at 1. Ties keep their input order."""
    means_df = contributions_df.groupBy("psp").agg(
        *(avg(F.abs(contribution_column(name))).alias(name) for name in features)
    )
    struct_exprs = ", ".join(
        f"struct('{name}' AS feature, {name} AS mean_abs_contribution)"
        for name in features
    )
    rank_expr = "row_number() OVER (PARTITION BY psp ORDER BY col.mean_abs_contribution DESC, pos) AS rank"
    return means_df.selectExpr("psp", f"posexplode(array({struct_exprs}))").selectExpr(
        "psp", "col.*", rank_expr
    )


def compute_shapley_values(
    forest: Forest, values: np.ndarray, psp: str
) -> tuple[float, np.ndarray]:
    """Return the provider's base value and each feature's contribution to each row of ``values``."""
    columns = np.ascontiguousarray(values.T)
    roots = forest.predicting_roots(psp)
    base_value = 0.0
    contributions = np.zeros(columns.shape)
    quadrature_cache = {}
    for root in roots:
        for subtree_root, shares, missed in _paths(
            forest,
            columns,
            root,
            {},
            np.zeros(len(values), np.int32),
            SMALL_SUBTREE_THRESHOLD,
        ):
            splits = _find_subtree_splits(forest, subtree_root, SMALL_SUBTREE_THRESHOLD)
            unique_rows, group_idx = _group_equivalent_rows(
                forest, columns, splits, missed
            )
            split_columns = {
                feature: columns[feature].take(unique_rows)
                for feature in forest.feature[splits].tolist()
            }
            subtree_base, by_feature = _compute_subtree_contributions(
                forest,
                _paths(
                    forest, split_columns, subtree_root, shares, missed[unique_rows]
                ),
                quadrature_cache,
            )
            base_value += subtree_base / len(roots)
            for feature, contribution in by_feature.items():
                contributions[feature] += (contribution / len(roots)).take(group_idx)
    contributions[np.abs(contributions) < NOISE_TOLERANCE] = 0
    return base_value, contributions


def _compute_subtree_contributions(
    forest: Forest, leaf_paths: Iterator, quadrature_cache: dict
) -> tuple[float, dict[int, np.ndarray]]:
    """Sum the base value and each row's per-feature contributions over the leaves yielded by ``_paths``."""
    base_value, by_feature = 0.0, {}
    for leaf, shares, missed in leaf_paths:
        base_value += forest.prob[leaf] * math.prod(shares.values())
        if 2 ** len(shares) <= len(missed):
            bitmasks = np.arange(2 ** len(shares))
        else:
            bitmasks, missed = np.unique(missed, return_inverse=True)
        if len(shares) not in quadrature_cache:
            quadrature_cache[len(shares)] = np.polynomial.legendre.leggauss(
                len(shares) // 2 + 1
            )
        leaf_shapley = _compute_leaf_shapley(
            np.array([*shares.values()]), bitmasks, *quadrature_cache[len(shares)]
        )
        for feature, contribution in zip(
            shares, forest.prob[leaf] * leaf_shapley, strict=True
        ):
            by_feature[feature] = by_feature.get(feature, 0.0) + contribution.take(
                missed
            )
    return base_value, by_feature


def _find_subtree_splits(
    forest: Forest, root: int, max_splits: int
) -> list[int] | None:
    """Return the split nodes of a subtree, or None if there are more than ``max_splits``."""
    queue, splits = [root], []
    for node_idx in queue:
        if forest.feature[node_idx] != LEAF:
            if len(splits) == max_splits:
                return None
            splits.append(node_idx)
            queue += [forest.right[node_idx] - 1, forest.right[node_idx]]
    return splits


def _group_equivalent_rows(
    forest: Forest, columns: np.ndarray, splits: list[int], missed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group rows by ``missed`` and their decisions at ``splits``. Return one row index per group and each row's group."""
    group_keys = missed.astype(np.int64)
    for node_idx in splits:
        group_keys += group_keys
        group_keys += columns[forest.feature[node_idx]] <= forest.threshold[node_idx]
    encoded = pa.array(group_keys).dictionary_encode()
    unique_rows = np.empty(len(encoded.dictionary), np.intp)
    group_idx = encoded.indices.to_numpy().astype(np.intp)
    unique_rows[group_idx] = np.arange(len(group_idx))
    return unique_rows, group_idx


def _paths(
    forest: Forest,
    columns: np.ndarray | dict,
    at: int,
    shares: dict[int, float],
    missed: np.ndarray,
    stop_at: int = 0,
) -> Iterator:
    """Yield (leaf, shares, missed) for each leaf under node ``at``.

    ``shares`` maps each feature on the path to the fraction of training rows that meet its conditions.
    ``missed`` is a per-row bitmask in which bit ``k`` is set if the row fails a condition on the path's ``k``-th feature.
    A subtree with at most ``stop_at`` splits is treated as a leaf.
    """
    if _find_subtree_splits(forest, at, stop_at) is not None:
        yield at, shares, missed
        return
    feature = int(forest.feature[at])
    children = [forest.right[at] - 1, forest.right[at]]
    child_sizes = (
        forest.n_rows[children] if forest.n_rows[children].any() else np.ones(2)
    )
    feature_bit = np.int32(1 << [*shares, feature].index(feature))
    goes_left = columns[feature] <= forest.threshold[at]
    for child, share, fails_condition in zip(
        children, child_sizes / child_sizes.sum(), (~goes_left, goes_left), strict=True
    ):
        child_shares = shares | {feature: shares.get(feature, 1.0) * share}
        yield from _paths(
            forest,
            columns,
            child,
            child_shares,
            missed | fails_condition * feature_bit,
            stop_at,
        )


def _compute_leaf_shapley(
    shares: np.ndarray, bitmasks: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the Shapley values of a leaf's weight for each feature and bitmask.

    ``points`` and ``weights`` define a quadrature rule on [-1, 1]. If each feature is included with probability ``t``,
    its expected factor is ``share + t * gain``. A feature's Shapley value is its gain times the other features'
    expected factors, averaged over ``t``.
    """
    is_met = 1 - (bitmasks >> np.arange(len(shares))[:, None] & 1)
    gains = is_met - shares[:, None]
    shapley_values = np.zeros(is_met.shape)
    for t, weight in zip((points + 1) / 2, weights / 2, strict=True):
        factors = shares[:, None] + t * gains
        # A factor is 0 only where its gain is also 0, so dividing by 1 instead is safe.
        shapley_values += (
            weight * gains * math.prod(factors) / np.where(factors == 0, 1, factors)
        )
    return shapley_values
