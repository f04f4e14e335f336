"""Summarize the trees in a node table: size statistics, AUCs and decision rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from payroute.trees.model import FULL_FIT_FOLD

NODE_DEPTH_EXPR = "(length(bin(node_no)) - 1)"


def compute_tree_stats(nodes: DataFrame) -> DataFrame:
    """Return node, leaf, feature and training row counts, depth and probability range per ``psp`` and ``fold``."""
    leaf_filter = "FILTER (WHERE feature IS NULL)"
    return nodes.groupBy("psp", "fold").agg(
        expr("int(count(*)) AS n_nodes"),
        expr(f"int(count(*) {leaf_filter}) AS n_leaves"),
        expr(f"max({NODE_DEPTH_EXPR}) AS depth"),
        expr("size(collect_set(feature)) AS n_features"),
        expr(f"sum(n_rows) {leaf_filter} AS n_train"),
        expr(f"min(prob) {leaf_filter} AS min_prob"),
        expr(f"max(prob) {leaf_filter} AS max_prob"),
    )


def compute_tree_aucs(
    nodes: DataFrame, tree_keys: Sequence[str] = ("psp", "config_id", "fold")
) -> DataFrame:
    """Compute each tree's size, ``train_auc`` and ``held_auc`` from its leaves' training and held-out counts.

    The AUC is the exact probability that a success scores above a failure. It is null unless both classes occur.
    """
    count_cols = {
        "train": ("n_rows", "n_success"),
        "held": ("held_rows", "held_success"),
    }
    sum_exprs, rank_exprs, auc_exprs = [], [], []
    for subset, (rows, successes) in count_cols.items():
        failures = f"({rows} - {successes})"
        cumulative_failures = (
            f"sum({failures}) OVER (PARTITION BY {', '.join(tree_keys)} ORDER BY score)"
        )
        total_pairs = f"double(sum({successes})) * sum({failures})"
        sum_exprs += [
            expr(f"sum({rows}) AS {rows}"),
            expr(f"sum({successes}) AS {successes}"),
        ]
        rank_exprs.append(f"{cumulative_failures} - {failures} / 2 AS {subset}_beaten")
        auc_exprs.append(
            expr(
                f"try_divide(sum({successes} * {subset}_beaten), {total_pairs}) AS {subset}_auc"
            )
        )

    leaves = nodes.where("feature IS NULL").groupBy(*tree_keys, "score")
    per_score = leaves.agg(
        expr("count(*) AS n_leaves"),
        expr(f"max({NODE_DEPTH_EXPR}) AS depth"),
        *sum_exprs,
    )
    size_exprs = expr("int(sum(n_leaves)) AS n_leaves"), expr("max(depth) AS depth")
    return (
        per_score.selectExpr("*", *rank_exprs)
        .groupBy(*tree_keys)
        .agg(*size_exprs, *sum_exprs, *auc_exprs)
    )


def extract_decision_rules(nodes: DataFrame, max_depth: int = 4) -> DataFrame:
    """Return one readable rule per node of each provider's full-data tree, down to ``max_depth``.

    A rule is null if the split of any of the node's ancestors is missing.
    """
    top_nodes = (
        nodes.where(f"fold = {FULL_FIT_FOLD}")
        .withColumn("depth", expr(NODE_DEPTH_EXPR))
        .where(f"depth <= {max_depth}")
    )
    splits = "map_from_entries(collect_list(struct(node_no, struct(feature, threshold))) OVER (PARTITION BY psp))"
    # The bits of a node's number encode its path from the root.
    path = "transform(filter(sequence(depth, 0), up -> up < depth), up -> shiftright(node_no, up))"
    parent = "splits[shiftright(step, 1)]"
    threshold = f"IF({parent}.threshold IS NULL, NULL, format_string('%.3f', {parent}.threshold))"
    condition = (
        f"concat({parent}.feature, IF(step % 2 = 0, ' <= ', ' > '), {threshold})"
    )
    return (
        top_nodes.selectExpr("*", f"{splits} AS splits")
        .selectExpr("*", f"transform({path}, step -> {condition}) AS conditions")
        .selectExpr(
            "psp",
            "node_no",
            "depth",
            "IF(exists(conditions, each -> each IS NULL), NULL, array_join(conditions, ' and ')) AS rule",
            "try_divide(n_rows, max(IF(node_no = 1, n_rows, NULL)) OVER (PARTITION BY psp)) AS row_share",
            "score AS success_share",
            "2 * score * (1 - score) AS impurity",
            "IF(score > 0.5, 'Success', 'Failure') AS predicted",
            "feature IS NULL AS is_leaf",
            f"feature IS NOT NULL AND depth = {max_depth} AS truncated",
        )
    )
