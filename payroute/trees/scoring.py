"""Score each payment attempt with the trees of the provider it was routed to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from payroute.operators.rates import count_outcomes
from payroute.trees.model import FULL_FIT_FOLD, SuccessModel, with_model_inputs


def with_probability(features: DataFrame, model: SuccessModel) -> DataFrame:
    """Add ``prob``, the calibrated success probability. It is null for providers that are not in the model."""
    return with_model_inputs(features).select(
        *features.columns, model.own_probability().alias("prob")
    )


def score_known_providers(features: DataFrame, model: SuccessModel) -> DataFrame:
    """Filter to the model's providers and add ``prob``. Filtering on ``prob`` instead would score rows twice."""
    return with_probability(features.where(col("psp").isin(model.providers)), model)


def with_leaf(
    features: DataFrame, model: SuccessModel, fold: int = FULL_FIT_FOLD
) -> DataFrame:
    """Add the ``node_no``, raw ``score`` and ``predicted`` outcome of the leaf reached in the tree for ``fold``."""
    scored = with_model_inputs(features).select(
        *features.columns, model.own_leaf(str(fold)).alias("leaf")
    )
    return scored.selectExpr(
        *features.columns, "leaf.*", "int(leaf.score > 0.5) AS predicted"
    )


def with_own_fold_score(features: DataFrame, model: SuccessModel) -> DataFrame:
    """Add the raw ``score`` from the tree that matches the attempt's ``fold`` column."""
    return with_model_inputs(features).select(
        *features.columns, model.own_leaf("fold")["score"].alias("score")
    )


def count_leaf_outcomes(features: DataFrame, model: SuccessModel) -> DataFrame:
    """Count outcomes per ``psp``, ``fold`` and ``node_no``, scoring each attempt with all of its provider's trees."""
    scored = with_model_inputs(features).select(
        "psp", "success", model.own_leaves().alias("leaves")
    )
    # With a plain inline, Spark would add a non-empty filter that evaluates all trees again.
    return count_outcomes(
        scored.selectExpr("psp", "success", "inline_outer(leaves)"),
        "psp",
        "fold",
        "node_no",
    )


def with_leaf_counts(
    nodes: DataFrame, features: DataFrame, model: SuccessModel
) -> DataFrame:
    """Add each leaf's attempt count (``held_rows``) and success count (``held_success``) to a node table."""
    counts = count_leaf_outcomes(features, model).withColumnsRenamed(
        {"n": "held_rows", "n_success": "held_success"}
    )
    return nodes.join(counts, ["psp", "fold", "node_no"], "left").fillna(
        0, ["held_rows", "held_success"]
    )
