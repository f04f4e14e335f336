"""Cross-fit each provider's trees and combine them into a calibrated model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from payroute.operators.sampling import FoldAssignment
from payroute.settings import DEFAULTS, Settings, TreeLimits
from payroute.sources.tables import MODEL_NODES
from payroute.trees.calibration import calibrate
from payroute.trees.growth import grow_trees
from payroute.trees.model import FULL_FIT_FOLD
from payroute.trees.training_set import training_set


def with_folds(
    attempts: DataFrame, providers: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter the output of ``with_features`` to ``providers`` and add a ``fold`` column."""
    filtered_df = attempts.where(col("psp").isin(list(providers)))
    return FoldAssignment.plan(
        filtered_df.withColumns({"n_rows": lit(1), "n_success": col("success")}),
        settings,
    ).assign(filtered_df)


def cross_fit(
    attempts_with_folds: DataFrame,
    configs: Mapping[str, Sequence[TreeLimits]],
    settings: Settings = DEFAULTS,
    min_rows_per_tree: int = 0,
) -> DataFrame:
    """Fit one tree per held-out fold and one on all rows for each provider and configuration, and return the nodes."""
    with training_set(
        attempts_with_folds, list(configs), settings, fold="fold"
    ) as data:
        return grow_trees(
            data, configs, (FULL_FIT_FOLD, *range(settings.n_folds)), min_rows_per_tree
        )


def build_calibrated_model(
    nodes: DataFrame, method: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a model table from ``cross_fit`` nodes with one configuration per provider.

    Each fold's tree is calibrated on its held-out fold; the full-fit tree reports its observed success
    rates. A provider is dropped unless all of its fold trees were fitted and calibrated.
    """
    calibrated_count_expr = f"count_if(node_no = 1 AND fold != {FULL_FIT_FOLD} AND prob IS NOT NULL) OVER (PARTITION BY psp)"
    return (
        calibrate(nodes, method)
        .selectExpr("*", f"{calibrated_count_expr} = {settings.n_folds} AS is_complete")
        .where("is_complete")
        .withColumn(
            "prob", expr(f"IF(fold = {FULL_FIT_FOLD}, n_success / n_rows, prob)")
        )
        .select(*MODEL_NODES.columns)
    )
