"""Grow CART trees (Breiman et al., 1984) level by level for many providers, folds and configurations at once.

Tree limits only control whether a node is split and the minimum size of its children. Trees with the
same training set therefore share nodes until a limit makes them diverge, and a grid of 64 configurations
takes the same number of passes as its deepest tree alone.

The total node count is unlimited, but driver memory usage is bounded: a level that is too wide for one pass
is processed in batches, each fully grown before the next, and completed nodes are flushed to staging tables.

MLlib's decision tree is unsuitable here: it only evaluates binned thresholds, has no minimum split size, and
merges sibling leaves that predict the same class, losing the differences in success rate that routing relies on.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from payroute.runtime import create_small_dataframe, staged
from payroute.settings import TreeLimits
from payroute.trees import blocks
from payroute.trees.blocks import Node
from payroute.trees.model import FULL_FIT_FOLD
from payroute.trees.splits import SplitQuery, Split, best_splits
from payroute.trees.training_set import OutcomeCounts, TrainingSet

# Maximum nodes searched per pass, which bounds the counters per task. No level of the default grid exceeds it.
OPEN_NODES_AT_ONCE = 4096
# Number of completed nodes buffered on the driver before they are written to a table.
NODES_PER_TABLE = 50_000

_NODE_DDL = """psp string, fold int, config_ids array<int>, node_no int, depth int, feature string, threshold double,
    n_rows bigint, n_success bigint, score double, held_rows bigint, held_success bigint"""

_SCREENING_DDL = "psp string, feature string, threshold double, impurity double, n_left bigint, n_right bigint"


class _Branch(NamedTuple):
    """A node, the configurations whose trees share it, and their chosen split (None for a leaf)."""

    node: Node
    node_no: int
    tally: OutcomeCounts
    configs: dict[int, TreeLimits]
    split: Split | None = None

    def question(self, limits: TreeLimits) -> SplitQuery | None:
        """Return the split query for this node, or None if it cannot be split under ``limits``."""
        has_enough_rows = self.tally.rows >= max(
            limits.min_samples_split, 2 * limits.min_samples_leaf
        )
        if (
            self.tally.is_mixed
            and has_enough_rows
            and len(self.node.conditions) < limits.max_depth
        ):
            return SplitQuery(self.node, self.tally, limits.min_samples_leaf)
        return None

    def questions(self) -> set[SplitQuery]:
        return set(map(self.question, self.configs.values())) - {None}

    def settled(self, splits_by_query: Mapping[SplitQuery, Split]) -> list[_Branch]:
        """Group this node's configurations by their chosen split and return one branch per group."""
        configs_by_split = defaultdict(dict)
        for config_id, limits in self.configs.items():
            configs_by_split[splits_by_query.get(self.question(limits))][
                config_id
            ] = limits
        return [
            self._replace(configs=configs, split=split)
            for split, configs in configs_by_split.items()
        ]

    def children(self) -> list[_Branch]:
        if self.split is None:
            return []
        feature, threshold, _, left_counts = self.split
        right_counts = self.tally.without(left_counts)
        return [
            _Branch(
                self.node.child(feature, threshold, left=True),
                2 * self.node_no,
                left_counts,
                self.configs,
            ),
            _Branch(
                self.node.child(feature, threshold, left=False),
                2 * self.node_no + 1,
                right_counts,
                self.configs,
            ),
        ]


def grow_trees(
    data: TrainingSet,
    configs: Mapping[str, Sequence[TreeLimits]],
    held_out_folds: Sequence[int] = (FULL_FIT_FOLD,),
    min_rows_per_tree: int = 0,
) -> DataFrame:
    """Grow a tree for each provider, held-out ``fold`` and configuration, and return one row per node.

    ``config_id`` is an index into the provider's ``configs``. ``score`` is the weighted success rate of the
    node's ``n_rows`` training rows. ``held_rows`` and ``held_success`` count the held-out rows that reach
    the node. Providers with too few rows are skipped, as are folds whose training set has only one class
    or fewer than ``min_rows_per_tree`` rows.
    """
    frontier = []
    for psp, limits in configs.items():
        if data.can_train(psp):
            roots = (data.root(psp, fold) for fold in held_out_folds)
            frontier += [
                _Branch(root, 1, data.root_tally(root), dict(enumerate(limits)))
                for root in roots
            ]
    frontier = [
        root
        for root in frontier
        if root.tally.is_mixed and root.tally.rows >= min_rows_per_tree
    ]

    node_dfs = []
    for batch in itertools.batched(_expand_branches(data, frontier), NODES_PER_TABLE):
        batch_df = _build_node_table(data, batch)
        node_dfs.append(staged(batch_df) if len(batch) == NODES_PER_TABLE else batch_df)
    shared_nodes = reduce(DataFrame.union, node_dfs or [_build_node_table(data, [])])
    return shared_nodes.selectExpr("*", "explode(config_ids) AS config_id").drop(
        "config_ids"
    )


def _expand_branches(data: TrainingSet, roots: list[_Branch]) -> Iterator[_Branch]:
    """Yield every node with its split. Nodes are expanded in LIFO order to keep the stack small at any depth."""
    stack, new_branches = [], roots
    while new_branches or stack:
        for branch in new_branches:
            if branch.questions():
                stack.append(branch)
            else:
                yield branch
        batch, stack = stack[-OPEN_NODES_AT_ONCE:], stack[:-OPEN_NODES_AT_ONCE]
        splits_by_query = dict(
            best_splits(
                data,
                sorted({query for branch in batch for query in branch.questions()}),
            )
        )
        resolved = [
            variant for branch in batch for variant in branch.settled(splits_by_query)
        ]
        yield from resolved
        new_branches = [child for branch in resolved for child in branch.children()]


def _build_node_table(data: TrainingSet, branches: Sequence[_Branch]) -> DataFrame:
    held_out_by_node = _count_held_out_outcomes(
        data,
        sorted(
            {
                branch.node
                for branch in branches
                if branch.node.held_out_fold != FULL_FIT_FOLD
            }
        ),
    )
    features = data.settings.features

    def to_row(branch: _Branch) -> tuple:
        node, node_no, counts, configs, split = branch
        failure_weight, success_weight = data.outcome_weights(node)
        # Dividing integers only once maps equal ratios to identical doubles, so they count as ties in the AUC.
        score = (
            success_weight
            * counts.successes
            / (success_weight * counts.successes + failure_weight * counts.failures)
        )
        split_fields = (
            (features[split.feature], split.threshold) if split else (None, None)
        )
        held_out = held_out_by_node.get(node, OutcomeCounts(0, 0))
        node_fields = (
            data.providers[node.provider],
            node.held_out_fold,
            list(configs),
            node_no,
            len(node.conditions),
        )
        return (
            *node_fields,
            *split_fields,
            counts.rows,
            counts.successes,
            score,
            held_out.rows,
            held_out.successes,
        )

    return create_small_dataframe(data.spark, map(to_row, branches), _NODE_DDL)


def _count_held_out_outcomes(
    data: TrainingSet, nodes: list[Node]
) -> dict[Node, OutcomeCounts]:
    if not nodes:
        return {}
    counts_df = data.count(
        blocks.count_held_out, {"node": "bigint"}, "node", nodes=nodes
    )
    return {
        nodes[node_idx]: OutcomeCounts(*outcomes)
        for node_idx, *outcomes in counts_df.collect()
    }


def screen_features(data: TrainingSet, min_leaf: int) -> DataFrame:
    """Return the best root split for each trainable provider and feature, with nulls where no valid split exists."""
    roots = {
        psp: data.root(psp, FULL_FIT_FOLD)
        for psp in data.providers
        if data.can_train(psp)
    }
    queries = [
        SplitQuery(root, data.root_tally(root), min_leaf) for root in roots.values()
    ]
    splits = {
        (query.node, feature): (
            threshold,
            impurity,
            left_counts.rows,
            query.tally.rows - left_counts.rows,
        )
        for query, (feature, threshold, impurity, left_counts) in best_splits(
            data, queries, per_feature=True
        )
    }
    rows = [
        (psp, name, *splits.get((root, feature), (None,) * 4))
        for psp, root in roots.items()
        for feature, name in enumerate(data.settings.features)
    ]
    return create_small_dataframe(data.spark, rows, _SCREENING_DDL)
