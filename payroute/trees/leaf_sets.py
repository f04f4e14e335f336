"""Rescore a row when only a few of its features change, without traversing the full trees each time.

For each tree, the fixed features determine a bitmask of the leaves that the row can still reach. The varying
features give a second bitmask. Their intersection is exactly one leaf, whose bit index is used to look up
its probability. Based on QuickScorer (Lucchese et al., 2015).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import batched
from typing import NamedTuple

from payroute.functions.literals import (
    sql_array,
    sql_double,
    sql_doubles,
    sql_element_at,
)
from payroute.trees.forest import LEAF, Forest

# Maps a feature name to its SQL expression, or to a constant if the value is known in advance.
Inputs = Mapping[str, str | float]

# Number of bits in a positive bigint. A tree with more leaves needs several bitmasks.
LEAVES_PER_SET = 63


class _LeafGroup(NamedTuple):
    """Leaves of one tree that share a bitmask, lowest bit first. ``place`` is its index in a row's bitmask array."""

    place: int
    root: int
    leaves: tuple[int, ...]


class LeafSets:
    """Builds bitmask SQL for the prediction trees of ``providers``. Results are bit-identical to tree traversal."""

    def __init__(self, forest: Forest, providers: Sequence[str]):
        self._forest = forest
        self._roots = [forest.predicting_roots(psp) for psp in providers]
        self._groups: list[_LeafGroup] = []
        for root in (root for psp_roots in self._roots for root in psp_roots):
            for leaves in batched(self._leaves_below(root), LEAVES_PER_SET):
                self._groups.append(_LeafGroup(len(self._groups), root, leaves))

    def reachable(self, fixed_inputs: Inputs) -> str:
        """Return SQL for a row's bitmask array, marking the leaves it can reach given only ``fixed_inputs``."""
        return sql_array(
            (
                _bitmask_to_sql(self._set_of(group, fixed_inputs))
                for group in self._groups
            ),
            "bigint",
        )

    def probabilities(self, masks: str, varying_inputs: Inputs) -> str:
        """Return SQL for each provider's mean ``prob``, given the ``reachable`` bitmasks and all remaining features."""

        def group_prob_sql(group: _LeafGroup) -> str:
            # bit_count(mask - 1) is the index of the single set bit. An empty mask gives 64, which has no probability.
            leaf_idx = f"bit_count(({sql_element_at(masks, group.place)} & {_bitmask_to_sql(self._set_of(group, varying_inputs))}) - 1)"
            return sql_element_at(
                sql_doubles(self._forest.prob.take(group.leaves)), leaf_idx
            )

        def tree_prob_sql(root: int) -> str:
            return f"coalesce({', '.join(group_prob_sql(group) for group in self._groups if group.root == root)})"

        return sql_array(
            (
                f"({' + '.join(map(tree_prob_sql, psp_roots))}) / {len(psp_roots)}D"
                for psp_roots in self._roots
            ),
            "double",
        )

    def _leaves_below(self, node_idx: int) -> list[int]:
        right = int(self._forest.right[node_idx])
        return (
            [node_idx]
            if self._forest.feature[node_idx] == LEAF
            else self._leaves_below(right - 1) + self._leaves_below(right)
        )

    def _set_of(self, group: _LeafGroup, inputs: Inputs) -> int | str:
        """Return the bitmask of the group's leaves reachable given ``inputs``: an int if constant, otherwise SQL."""
        forest = self._forest
        leaf_bits = {leaf: 1 << bit_idx for bit_idx, leaf in enumerate(group.leaves)}

        def subtree_mask(node_idx: int) -> int | str:
            if forest.feature[node_idx] == LEAF:
                return leaf_bits.get(node_idx, 0)
            source = inputs.get(forest.features[forest.feature[node_idx]])
            threshold = forest.threshold[node_idx]
            if math.isnan(threshold):
                return subtree_mask(forest.right[node_idx])
            left = subtree_mask(forest.right[node_idx] - 1)
            right = subtree_mask(forest.right[node_idx])
            if source is None:
                return _union_bitmasks(left, right)
            if not isinstance(source, str):
                return left if source <= threshold else right
            branch_sql = f"IF({source} <= {sql_double(threshold)}, {_bitmask_to_sql(left)}, {_bitmask_to_sql(right)})"
            return left if left == right else branch_sql

        return subtree_mask(group.root)


def _union_bitmasks(left: int | str, right: int | str) -> int | str:
    if isinstance(left, int) and isinstance(right, int):
        return left | right
    return (
        f"({_bitmask_to_sql(left)} | {_bitmask_to_sql(right)})"
        if left and right
        else left or right
    )


def _bitmask_to_sql(mask: int | str) -> str:
    return f"{mask}L" if isinstance(mask, int) else mask
