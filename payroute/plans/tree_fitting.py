"""Fit and validate per-provider decision trees with fixed hyperparameters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from payroute.operators.features import ATTEMPT_KEY, with_features
from payroute.operators.tuning import build_cv_trials
from payroute.plans.features import materialize_features
from payroute.plans.inputs import read_schedule, read_sessions_and_schedule
from payroute.runtime import run_concurrently, create_small_dataframe
from payroute.settings import DEFAULTS, Settings, TreeLimits
from payroute.sources.outputs import OutputFolder
from payroute.sources.tables import ATTEMPTS
from payroute.trees.cross_fitting import cross_fit, with_folds
from payroute.trees.growth import grow_trees, screen_features
from payroute.trees.inspection import compute_tree_aucs
from payroute.trees.model import FULL_FIT_FOLD, SuccessModel, check_model_size
from payroute.trees.scoring import with_own_fold_score
from payroute.trees.training_set import training_set

_NODE_OUTPUT_COLUMNS = [
    "psp",
    "node_no",
    "depth",
    "feature",
    "threshold",
    "n_rows",
    "n_success",
    "score",
]


def fixed_configs(
    providers: Sequence[str], settings: Settings
) -> dict[str, list[TreeLimits]]:
    return {psp: [settings.limits_for(psp)] for psp in providers}


def fit_provider_trees(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit an exact, class-balanced decision tree on all attempts of each provider."""
    return _fit(spark, data_dir, settings, max_thresholds=None)


def fit_binned_trees(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    max_thresholds: int = 64,
) -> DataFrame:
    """Fit provider trees on quantile-binned features, using half as many passes as an exact fit."""
    return _fit(spark, data_dir, settings, max_thresholds)


def _fit(
    spark: SparkSession, data_dir: str, settings: Settings, max_thresholds: int | None
) -> DataFrame:
    sessions, schedule = read_sessions_and_schedule(spark, data_dir, settings)
    features = with_features(sessions, settings)
    with training_set(
        features, schedule.providers, settings, max_thresholds=max_thresholds
    ) as dataset:
        return grow_trees(
            dataset, fixed_configs(schedule.providers, settings)
        ).selectExpr(*_NODE_OUTPUT_COLUMNS)


def best_split_per_feature(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the best single split for each provider and feature, using the grid's smallest leaf size."""
    sessions, schedule = read_sessions_and_schedule(spark, data_dir, settings)
    with training_set(
        with_features(sessions, settings), schedule.providers, settings
    ) as dataset:
        return screen_features(dataset, min(settings.min_leaf_sizes))


def out_of_fold_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score each attempt with a tree fitted without its purchase; the score is null if there are too few training rows.

    Writes per-fold AUCs to ``fold_aucs``, and each provider's mean AUC, standard error and overfit gap
    relative to the full fit to ``cross_validation``.
    """
    out = OutputFolder.for_job(spark, "out_of_fold_scores", out_dir)
    providers = read_schedule(spark, data_dir).providers
    configs = fixed_configs(providers, settings)
    check_model_size(configs, settings)
    attempts = materialize_features(
        out, ATTEMPTS.read(spark, data_dir), settings, session_columns=()
    )
    attempts_with_folds = with_folds(attempts, providers, settings)
    nodes = cross_fit(
        attempts_with_folds,
        configs,
        settings,
        min_rows_per_tree=settings.min_training_rows,
    )
    fold_trees = nodes.where(f"fold != {FULL_FIT_FOLD}")
    summary_columns = ["psp", "cv_auc_mean", "cv_auc_se", "train_auc", "overfit_gap"]
    scored, *_ = run_concurrently(
        spark,
        lambda: with_own_fold_score(
            attempts_with_folds, SuccessModel.from_nodes(fold_trees, settings)
        ),
        lambda: out.table(
            "fold_aucs",
            compute_tree_aucs(fold_trees).selectExpr("psp", "fold", "held_auc AS auc"),
        ),
        lambda: out.table(
            "cross_validation",
            build_cv_trials(nodes, configs, settings).selectExpr(*summary_columns),
        ),
    )
    return scored.selectExpr(*ATTEMPT_KEY, "psp", "success", "fold", "score")


def backtest_latest_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run out-of-time validation: train on earlier purchases and test on those started in the latest month."""
    sessions, schedule = read_sessions_and_schedule(spark, data_dir, settings)
    # Use months as folds, so building the training set also finds the latest month. Attempts at unknown providers
    # can determine that month, so group them under a placeholder name that cannot collide with a known provider.
    placeholder_psp = "not " + " or ".join(schedule.providers)
    psp_col = when(col("psp").isin(schedule.providers), col("psp")).otherwise(
        placeholder_psp
    )
    features = with_features(sessions, settings).withColumn("psp", psp_col)
    month_expr = "year(first_ts) * 12 + month(first_ts)"
    with training_set(
        features, [*schedule.providers, placeholder_psp], settings, fold=month_expr
    ) as dataset:
        test_month = max((fold for _, fold in dataset.tallies), default=0)
        nodes = grow_trees(
            dataset,
            fixed_configs(schedule.providers, settings),
            [test_month],
            settings.min_training_rows,
        )

    split_counts = []
    for psp in schedule.providers:
        n_total, n_train = (
            dataset.root_tally(dataset.root(psp, fold)).rows
            for fold in (FULL_FIT_FOLD, test_month)
        )
        split_counts.append((psp, n_train, n_total - n_train))
    provider_counts = create_small_dataframe(
        spark, split_counts, "psp string, n_train bigint, n_test bigint"
    )
    tree_metrics = compute_tree_aucs(nodes).selectExpr(
        "psp", "n_leaves", "train_auc", "held_auc AS test_auc"
    )
    return provider_counts.join(tree_metrics, "psp", "left").fillna(0, ["n_leaves"])
