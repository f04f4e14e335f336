"""Find the exact best Gini split for many tree nodes at once, without sorting their rows.

The first pass counts outcomes in coarse bins. That gives the impurity of every split between two bins,
and a lower bound for every split inside one: impurity is concave in the failures and successes sent left,
so no split can beat sending only the bin's failures, only its successes, all of it or none of it left.
Bins whose lower bound exceeds the best known impurity are pruned. While the remaining bins still hold many
rows, they are subdivided and screened again; a final pass counts their distinct values. (Compare Alsabti,
Ranka and Singh, "CLOUDS: A Decision Tree Classifier for Large Datasets", KDD 1998.)

Each task emits one row per bin or candidate value, and these are aggregated across the cluster before any
window function runs. So neither the rows nor the partial counts of a node are ever gathered in one task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from payroute.runtime import create_small_dataframe
from payroute.trees import blocks
from payroute.trees.blocks import Node, Spans
from payroute.trees.training_set import OutcomeCounts, TrainingSet

# Impurities within this tolerance are tied. Ties are broken by feature order, then by lowest threshold.
IMPURITY_TOLERANCE = 1e-12

# Screening again costs a pass over all rows, so it is done only while the candidate spans hold more
# than this many rows and this share of all rows. None of these four constants affects the fitted trees.
SUBDIVIDE_ABOVE_ROWS = 300_000
SUBDIVIDE_ABOVE_SHARE = 0.2
PARTS_PER_SPAN = 16
MAX_PARTS = 1 << 21


class SplitQuery(NamedTuple):
    """A request to split ``node``, whose outcome counts are ``tally``, with at least ``min_leaf`` rows per side."""

    node: Node
    tally: OutcomeCounts
    min_leaf: int


class Split(NamedTuple):
    feature: int
    threshold: float
    impurity: float
    left: OutcomeCounts


def best_splits(
    data: TrainingSet, questions: Sequence[SplitQuery], per_feature: bool = False
) -> list[tuple[SplitQuery, Split]]:
    """Return the best split for each query that has one; with ``per_feature``, the best split on each feature."""
    if not questions:
        return []
    search = _SplitSearch(data, questions, "node, feature" if per_feature else "node")
    candidates = (
        search.cuts_at_values(search.contested_spans())
        if data.exact
        else search.cuts_at_bounds()
    )

    rank_window = f"PARTITION BY {search.contest}, min_leaf ORDER BY feature, position"
    min_impurity = f"min(impurity) OVER ({rank_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    tied = candidates.selectExpr(
        "*", f"impurity <= {min_impurity} + {IMPURITY_TOLERANCE} AS is_tied"
    ).where("is_tied")
    best = tied.selectExpr("*", f"row_number() OVER ({rank_window}) AS place").where(
        "place = 1"
    )
    result_cols = [
        "node",
        "min_leaf",
        "feature",
        "position",
        "threshold",
        "impurity",
        "left_failures",
        "left_successes",
    ]

    results = []
    for (
        node_idx,
        min_leaf,
        feature,
        position,
        threshold,
        impurity,
        *left,
    ) in best.selectExpr(*result_cols).collect():
        node, counts = search.open_nodes[node_idx]
        if not data.exact:
            threshold = float(data.bounds[node.provider][feature][position])
        results.append(
            (
                SplitQuery(node, counts, min_leaf),
                Split(feature, threshold, impurity, OutcomeCounts(*left)),
            )
        )
    return results


def _gini_impurity_sql(failures: str, successes: str) -> str:
    """Return SQL for the weighted Gini impurity of a split that sends ``failures`` and ``successes`` left."""

    def child_impurity_sql(child_failures: str, child_successes: str) -> str:
        weighted_failures = f"failure_weight * ({child_failures})"
        weighted_successes = f"success_weight * ({child_successes})"
        return f"{weighted_failures} * {weighted_successes} / greatest({weighted_failures} + {weighted_successes}, 1D)"

    left = child_impurity_sql(failures, successes)
    right = child_impurity_sql(
        f"node_failures - {failures}", f"node_successes - {successes}"
    )
    return f"2 * ({left} + {right}) / (failure_weight * node_failures + success_weight * node_successes)"


def _apply_min_leaf_constraint(
    impurity: str, min_left_rows: str, max_left_rows: str, min_leaf: str
) -> str:
    """Return SQL for ``impurity``, or null if no left row count in the range satisfies ``min_leaf`` on both sides."""
    is_valid = f"{max_left_rows} >= {min_leaf} AND {min_left_rows} <= node_failures + node_successes - {min_leaf}"
    return f"IF({is_valid}, {impurity}, NULL)"


def _explode_leaf_sizes(candidates: DataFrame) -> DataFrame:
    constrained_impurity = _apply_min_leaf_constraint(
        "impurity", "left_rows", "left_rows", "min_leaf"
    )
    return candidates.selectExpr("*", "explode(min_leaves) AS min_leaf").withColumn(
        "impurity", expr(constrained_impurity)
    )


class _SplitSearch:
    """Runs the split search for one tree level. Splits are ranked within groups keyed by the ``contest`` columns.

    Every pass yields one row per ``position`` along a node's feature: a bin, a part of a span, or a
    single value. ``failures`` and ``successes`` count outcomes at that position, ``below_*`` before it, and
    ``left_*`` before or at it. ``base_*`` count outcomes before its span, and ``node_*`` in the whole node.
    """

    def __init__(
        self, data: TrainingSet, questions: Sequence[SplitQuery], group_cols: str
    ):
        leaf_sizes = defaultdict(list)
        for node, counts, min_leaf in questions:
            leaf_sizes[node, counts].append(min_leaf)
        self.data = data
        self.contest = group_cols
        self.open_nodes = list(leaf_sizes)
        self.nodes = [node for node, _ in self.open_nodes]
        node_stats = [
            (
                node_idx,
                *counts,
                *map(float, data.outcome_weights(node)),
                sizes,
                min(sizes),
                max(sizes),
            )
            for node_idx, ((node, counts), sizes) in enumerate(leaf_sizes.items())
        ]
        ddl = """node bigint, node_failures bigint, node_successes bigint, failure_weight double,
            success_weight double, min_leaves array<int>, loosest_leaf int, strictest_leaf int"""
        # Safe to broadcast: one row per open node, regardless of the size of the log.
        self.facts = broadcast(
            create_small_dataframe(data.packed.sparkSession, node_stats, ddl)
        )

    def cuts_at_bounds(self) -> DataFrame:
        """Return a candidate split after every bin, with the bin index as its ``position``."""
        return _explode_leaf_sizes(self._cuts_after_bins()).selectExpr(
            "*", "double(NULL) AS threshold"
        )

    def contested_spans(self) -> Spans:
        """Return the value ranges that can still contain the best split."""
        candidate_bins = self._screen(self._cuts_after_bins())
        bin_keys = zip(
            *(
                candidate_bins[name].to_pylist()
                for name in ("node", "feature", "position")
            ),
            strict=True,
        )
        bounds = [
            self.data.bounds[self.nodes[node].provider][feature][
                bin_idx - 1 : bin_idx + 1
            ]
            for node, feature, bin_idx in bin_keys
        ]
        spans, unresolved_rows = _bins_to_spans(
            candidate_bins, *np.reshape(bounds, (-1, 2)).T
        )

        subdivide_threshold = max(
            SUBDIVIDE_ABOVE_ROWS, SUBDIVIDE_ABOVE_SHARE * self.data.n_rows
        )
        prev_unresolved_rows = np.inf
        while (
            subdivide_threshold < unresolved_rows <= prev_unresolved_rows / 2
            and len(spans.node) * PARTS_PER_SPAN <= MAX_PARTS
        ):
            counts = self._count(
                blocks.count_parts, "bigint", "node", spans=spans, parts=PARTS_PER_SPAN
            )
            candidate_bins = self._screen(
                self._cuts_after(counts, "node, span", "true AS is_range")
            )
            edges = spans.edges(PARTS_PER_SPAN)
            span = candidate_bins["span"].to_numpy()
            part = candidate_bins["position"].to_numpy()
            prev_unresolved_rows = unresolved_rows
            spans, unresolved_rows = _bins_to_spans(
                candidate_bins, edges[span, part], edges[span, part + 1]
            )
        return spans

    def cuts_at_values(self, spans: Spans) -> DataFrame:
        """Return the candidate splits after distinct values in ``spans``, with their thresholds.

        A threshold is the midpoint to the next value in the node. If a split at the end of a span can be the best,
        the next span is retained too, because that split is part of its lower bound; so the next value is available.
        """
        counts = self._count(blocks.count_values, "double", "span", spans=spans)
        next_value = (
            "lead(position) OVER (PARTITION BY span ORDER BY position) AS next_value"
        )
        is_span_start = (
            "below_failures = base_failures AND below_successes = base_successes"
        )
        near_best = self._cuts_after(counts, "span", next_value).where(
            f"impurity <= ceiling OR {is_span_start}"
        )

        # A split can only be selected if it improves on all earlier splits in its span and ties with the span's best.
        span_window = "PARTITION BY span, min_leaf ORDER BY position"
        prev_min_impurity = f"min(impurity) OVER ({span_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        min_impurity = f"min(impurity) OVER ({span_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
        is_promising = f"impurity < coalesce({prev_min_impurity}, 1) AND impurity <= {min_impurity} + {IMPURITY_TOLERANCE} AS is_promising"
        candidates = (
            _explode_leaf_sizes(near_best)
            .selectExpr("*", is_promising)
            .where(f"is_promising OR {is_span_start}")
        )

        next_span_start = f"lead(position) OVER (PARTITION BY {self.contest}, min_leaf ORDER BY feature, position)"
        return candidates.selectExpr(
            "*",
            f"(position + coalesce(next_value, {next_span_start})) / 2 AS threshold",
        )

    def _count(
        self,
        count_fn: blocks.CountFunction,
        position_type: str,
        partition_col: str,
        **kwargs,
    ) -> DataFrame:
        key_types = {**blocks.SPAN_TYPES, "position": position_type}
        return self.data.count(
            count_fn, key_types, partition_col, nodes=self.nodes, **kwargs
        )

    def _cuts_after_bins(self) -> DataFrame:
        key_types = dict.fromkeys(("node", "feature", "position"), "bigint")
        counts = self.data.count(
            blocks.count_bins,
            key_types,
            "node",
            nodes=self.nodes,
            bounds=self.data.bounds,
        )
        single_span_counts = counts.selectExpr(
            "*", "0L AS span", "0L AS base_failures", "0L AS base_successes"
        )
        return self._cuts_after(
            single_span_counts, "node, feature", "position % 2 = 1 AS is_range"
        )

    def _cuts_after(
        self, counts: DataFrame, within: str, *extra_columns: str
    ) -> DataFrame:
        """Add cumulative outcome counts before and through each ``position``, and the impurity of the split after it."""
        running_window = (
            f"OVER (PARTITION BY {within} ORDER BY position ROWS UNBOUNDED PRECEDING)"
        )
        left_exprs = (
            f"base_{outcome} + sum({outcome}) {running_window} AS left_{outcome}"
            for outcome in OutcomeCounts._fields
        )
        return (
            counts.selectExpr("*", *left_exprs, *extra_columns)
            .join(self.facts, "node")
            .selectExpr(
                "*",
                *(
                    f"left_{outcome} - {outcome} AS below_{outcome}"
                    for outcome in OutcomeCounts._fields
                ),
                "left_failures + left_successes AS left_rows",
                "left_failures + left_successes - failures - successes AS below_rows",
                f"{_gini_impurity_sql('left_failures', 'left_successes')} AS impurity",
            )
        )

    def _screen(self, candidates: DataFrame) -> pa.Table:
        """Collect and sort the bins whose lower bound is no worse than the best split valid for all leaf sizes.

        The result size is bounded by the number of bins or parts, which is fixed by the settings.
        """
        only_failures_left = _gini_impurity_sql("left_failures", "below_successes")
        only_successes_left = _gini_impurity_sql("below_failures", "left_successes")
        interior_bound = (
            f"IF(is_range, least({only_failures_left}, {only_successes_left}), NULL)"
        )
        lower_bounds = [
            _apply_min_leaf_constraint(
                _gini_impurity_sql("below_failures", "below_successes"),
                "below_rows",
                "below_rows",
                "loosest_leaf",
            ),
            _apply_min_leaf_constraint(
                "impurity", "left_rows", "left_rows", "loosest_leaf"
            ),
            _apply_min_leaf_constraint(
                interior_bound, "below_rows + 1", "left_rows - 1", "loosest_leaf"
            ),
        ]
        min_impurity = f"min({_apply_min_leaf_constraint('impurity', 'left_rows', 'left_rows', 'strictest_leaf')})"
        scored_bins = candidates.selectExpr(
            *(
                "node",
                "feature",
                "span",
                "position",
                "below_failures",
                "below_successes",
            ),
            "IF(is_range, failures + successes, 0) AS unresolved_rows",
            f"least({', '.join(lower_bounds)}) AS floor",
            f"coalesce({min_impurity} OVER (PARTITION BY {self.contest}), 1) + 2 * {IMPURITY_TOLERANCE} AS ceiling",
        )
        candidate_bins = scored_bins.where("floor <= ceiling").toArrow()
        return candidate_bins.sort_by(
            [(name, "ascending") for name in ("node", "feature", "span", "position")]
        )


def _bins_to_spans(
    candidate_bins: pa.Table, lo: np.ndarray, hi: np.ndarray
) -> tuple[Spans, int]:
    """Return the candidate bins as spans, and the number of rows in them whose exact values are still unknown."""
    node, feature, *span_stats, unresolved_rows = (
        candidate_bins[name].to_numpy()
        for name in (
            "node",
            "feature",
            "below_failures",
            "below_successes",
            "ceiling",
            "unresolved_rows",
        )
    )
    return Spans(node, feature, *span_stats, lo, hi), unresolved_rows.sum()
