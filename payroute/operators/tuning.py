"""Score, rank and select tuning trials, from either the current run or the archive.

A trial is one tree configuration with its ``fold_aucs``. ``by`` names the grouping columns within which
trials are compared, such as the run and the provider.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, explode, expr, lit, row_number

from payroute.functions.statistics import is_finite, round_half_even
from payroute.operators.ordering import add_row_numbers
from payroute.runtime import create_small_dataframe
from payroute.settings import DEFAULTS, Settings, TreeLimits
from payroute.trees.inspection import compute_tree_aucs
from payroute.trees.model import FULL_FIT_FOLD

LIMIT_COLUMNS = list(TreeLimits._fields)
DIAGNOSTIC_COLUMNS = ["cv_auc_mean", "cv_auc_se", "train_auc", "overfit_gap"]

# Mean AUCs that differ only by floating-point noise must tie.
AUC_DECIMALS = 9

# Consecutive ids share a salt, so that a typical group has only one or two salts.
IDS_PER_SALT = 4096
N_SALTS = 4096

# Ascending sort keys.
_BEST_FIRST_ORDER = ["-cv_auc_mean", *LIMIT_COLUMNS, "trial_id"]
_SIMPLEST_FIRST_ORDER = [
    "n_leaves",
    "depth",
    "max_depth",
    "-min_samples_leaf",
    "-min_samples_split",
    "trial_id",
]


def build_cv_trials(
    nodes: DataFrame,
    configs: dict[str, Sequence[TreeLimits]],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build one scored trial per provider and configuration from the fold trees and full fits in ``nodes``.

    ``trial_id`` is the ``config_id``. A provider without trees gets null scores and zero leaves.
    """
    fold_aucs = ", ".join(
        f"max(IF(fold = {fold}, held_auc, NULL))" for fold in range(settings.n_folds)
    )
    full_fit_metrics = (
        expr(f"max(IF(fold = {FULL_FIT_FOLD}, {c}, NULL)) AS {c}")
        for c in ("train_auc", "n_leaves", "depth")
    )
    tree_aucs = compute_tree_aucs(nodes.repartition("psp", "config_id"))
    scores = tree_aucs.groupBy("psp", "config_id").agg(
        expr(f"array({fold_aucs}) AS fold_aucs"), *full_fit_metrics
    )
    grid = create_small_dataframe(
        nodes.sparkSession,
        [
            (psp, config_id, *limits)
            for psp in configs
            for config_id, limits in enumerate(configs[psp])
        ],
        "psp string, config_id int, "
        + ", ".join(f"{name} int" for name in LIMIT_COLUMNS),
    )
    class_weight = lit("balanced" if settings.balance_classes else "none")
    trials = grid.withColumn("class_weight", class_weight).join(
        scores, ["psp", "config_id"], "left"
    )
    return score_trials(
        trials.fillna(0, ["n_leaves", "depth"]).withColumnRenamed(
            "config_id", "trial_id"
        ),
        settings,
    )


def score_trials(trials: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``cv_auc_mean``, ``cv_auc_se`` and ``overfit_gap``.

    They are null unless every fold has a finite AUC. They are never NaN, which Spark would rank above all scores.
    """
    k = settings.n_folds
    fold_aucs = [f"get(fold_aucs, {fold})" for fold in range(k)]
    auc_sum = " + ".join(fold_aucs)
    variance = (
        f"({' + '.join(f'pow({auc} - exact_mean, 2)' for auc in fold_aucs)}) / {k}"
    )
    mean = round_half_even("exact_mean", AUC_DECIMALS)
    is_scored = f"size(fold_aucs) = {k} AND {is_finite(auc_sum)}"
    with_mean = trials.selectExpr(
        "*", f"IF({is_scored}, ({auc_sum}) / {k}, NULL) AS exact_mean"
    )
    return with_mean.selectExpr(
        *trials.columns,
        f"{mean} AS cv_auc_mean",
        f"sqrt({variance}) / sqrt({k}) AS cv_auc_se",
        f"IF({is_finite('train_auc')}, {round_half_even(f'train_auc - {mean}', AUC_DECIMALS)}, NULL) AS overfit_gap",
    )


def _filter_scored_trials(trials: DataFrame) -> DataFrame:
    return trials.where("cv_auc_mean IS NOT NULL")


def _best_first_order() -> list[Column]:
    return [expr(key).asc_nulls_last() for key in _BEST_FIRST_ORDER]


def _with_group_aggregates(
    trials: DataFrame, by: Sequence[str], *aggregates: str
) -> DataFrame:
    """Join each group's ``aggregates`` onto its trials, without shuffling a large group into one task.

    The join is salted by trial id, and a group's row is replicated only for the salts that its trials use.
    """
    salted = trials.selectExpr(
        "*", f"pmod(hash(trial_id div {IDS_PER_SALT}), {N_SALTS}) AS salt"
    )
    groups = salted.groupBy(*by).agg(
        *map(expr, aggregates), expr("collect_set(salt) AS salt")
    )
    return salted.join(groups.withColumn("salt", explode("salt")), [*by, "salt"]).drop(
        "salt"
    )


def with_trial_rank(trials: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each trial's 1-based rank within its group as ``place``; unscored trials rank last."""
    return add_row_numbers(trials, _best_first_order(), "place", by).withColumn(
        "place", expr("int(place + 1)")
    )


def select_top_trials(trials: DataFrame, by: Sequence[str], k: int = 10) -> DataFrame:
    """Return the top ``k`` scored trials per group. Spark applies the limit in each task before the shuffle."""
    rank = row_number().over(Window.partitionBy(*by).orderBy(*_best_first_order()))
    return (
        _filter_scored_trials(trials).withColumn("place", rank).where(f"place <= {k}")
    )


def select_simplest_within_one_se(trials: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select the simplest trial per group whose mean AUC is within one standard error of the best trial's.

    The result has the selected trial's own standard error, training AUC and overfit gap; ``delta`` is the
    best AUC minus its AUC. A group without scored trials gets zero candidates and nulls.
    """

    def build_min_by(sort_keys: list[str], columns: list[str], condition: str) -> str:
        return f"min_by(struct({', '.join(columns)}), struct({', '.join(sort_keys)})) FILTER (WHERE {condition})"

    best = build_min_by(
        _BEST_FIRST_ORDER, ["cv_auc_mean", "cv_auc_se"], "cv_auc_mean IS NOT NULL"
    )
    threshold_exprs = (
        f"{best}.cv_auc_mean AS best_cv_auc",
        f"{best}.cv_auc_mean - {best}.cv_auc_se AS threshold_1se",
    )
    is_candidate = "cv_auc_mean >= threshold_1se"
    trial_columns = [
        "trial_id",
        *LIMIT_COLUMNS,
        "class_weight",
        "n_leaves",
        "depth",
        *DIAGNOSTIC_COLUMNS,
    ]
    cleaned = trials.withColumn(
        "train_auc", expr(f"IF({is_finite('train_auc')}, train_auc, NULL)")
    )
    selected = (
        _with_group_aggregates(cleaned, by, *threshold_exprs)
        .groupBy(*by, "best_cv_auc", "threshold_1se")
        .agg(
            expr(
                f"{build_min_by(_SIMPLEST_FIRST_ORDER, trial_columns, is_candidate)} AS chosen"
            ),
            expr(f"count_if({is_candidate}) AS n_candidates"),
            expr("count(cv_auc_mean) AS n_scored"),
        )
    )
    delta = "best_cv_auc - chosen.cv_auc_mean AS delta"
    return selected.selectExpr(
        *by,
        "chosen.*",
        "best_cv_auc",
        "threshold_1se",
        "n_candidates",
        "n_scored",
        delta,
    )


def with_depth_stability(trials: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the scored trials, each with the mean standard error for its group and ``max_depth``."""
    return _with_group_aggregates(
        _filter_scored_trials(trials),
        [*by, "max_depth"],
        "avg(cv_auc_se) AS mean_se_at_depth",
    )


def auc_by_depth(
    trials: DataFrame, by: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot mean AUC by depth, varying each ``min_samples_*`` limit with the other fixed at its first grid value."""
    stack_expr = f"""stack(2,
        'min_samples_leaf', min_samples_leaf, min_samples_split = {settings.min_split_sizes[0]},
        'min_samples_split', min_samples_split, min_samples_leaf = {settings.min_leaf_sizes[0]}
    ) AS (varied, value, in_view)"""
    grid_trials = _filter_scored_trials(trials).where(
        col("max_depth").isin(list(settings.max_depths))
    )
    depth_means = (
        expr(f"avg(cv_auc_mean) FILTER (WHERE max_depth = {d}) AS depth_{d}")
        for d in settings.max_depths
    )
    return (
        grid_trials.selectExpr("*", stack_expr)
        .where("in_view")
        .groupBy(*by, "varied", "value")
        .agg(*depth_means)
    )
