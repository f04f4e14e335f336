"""Tune, calibrate and evaluate per-provider success models. Test purchases are never used for fitting or selection."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, expr, lit

from payroute.operators.features import ATTEMPT_KEY
from payroute.operators.metrics import compute_model_metrics
from payroute.operators.quality import fingerprint
from payroute.operators.sampling import reindex_by_provider, build_split_expr
from payroute.operators.tuning import (
    LIMIT_COLUMNS,
    build_cv_trials,
    select_simplest_within_one_se,
)
from payroute.plans.features import materialize_features
from payroute.plans.inputs import read_schedule
from payroute.plans.tree_fitting import fixed_configs
from payroute.runtime import run_concurrently
from payroute.settings import CALIBRATION_METHODS, DEFAULTS, Settings, TreeLimits
from payroute.sources.folders import read_text_file, write_text_file
from payroute.sources.model_store import save_model
from payroute.sources.outputs import OutputFolder
from payroute.sources.tables import ATTEMPTS
from payroute.trees.cross_fitting import build_calibrated_model, cross_fit, with_folds
from payroute.trees.inspection import extract_decision_rules
from payroute.trees.model import SuccessModel, check_model_size
from payroute.trees.scoring import score_known_providers, with_probability

_TRIAL_COLUMNS = [
    *LIMIT_COLUMNS,
    "cv_auc_mean",
    "cv_auc_se",
    "train_auc",
    "overfit_gap",
    "n_leaves",
    "depth",
]
# Settings that affect tuning results and are therefore part of the cache key.
_TUNING_SETTINGS = (
    *("session_gap_seconds", "countries", "cards", "providers"),
    *("seed", "test_share", "n_folds", "min_training_rows", "balance_classes", "grid"),
)
# Provider names for log messages. They come from the fee schedule, so the list is small.
_PROVIDER_NAMES_EXPR = "array_join(sort_array(collect_list(psp)), ', ')"


class TuningResult(NamedTuple):
    """Tree nodes and a scored trial for every configuration, plus the selected trial for each provider."""

    nodes: DataFrame
    trials: DataFrame
    chosen: DataFrame

    def results(self) -> DataFrame:
        joined = self.trials.join(
            self.chosen.selectExpr("psp", "trial_id AS chosen_id"), "psp"
        )
        return joined.selectExpr(
            "psp",
            "trial_id AS config_id",
            *_TRIAL_COLUMNS,
            "trial_id <=> chosen_id AS selected",
        )


def tune_provider_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cross-validate the full grid per provider and flag the simplest tree within one standard error of the best.

    Writes per-provider and combined CSV results, as well as ``chosen_parameters``. Providers that
    cannot be tuned are written to ``untuned_providers``.
    """
    out = OutputFolder.for_job(spark, "tune_provider_models", out_dir)
    attempts, providers = prepare_training(out, data_dir, grid_configs, settings)
    tuning = _load_or_tune(out, attempts, providers, settings)
    write_tuning_reports(out, tuning)
    return tuning.results()


def train_calibrated_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Tune, calibrate and save each provider's model, then score its attempts with the reloaded model.

    Writes ``model``, ``test_metrics``, ``rules`` and ``providers_without_model``. Reuses a completed
    tuning run in ``out_dir`` if it used the same attempts and grid.
    """
    out = OutputFolder.for_job(spark, "train_calibrated_models", out_dir)
    attempts, providers = prepare_training(out, data_dir, grid_configs, settings)
    tuning = _load_or_tune(out, attempts, providers, settings)
    nodes = save_tuned_model(out, tuning, settings)
    model = SuccessModel.from_nodes(nodes, settings)
    write_model_reports(out, attempts, providers, nodes, model)
    scored = with_probability(attempts.where(col("psp").isin(providers)), model)
    return scored.selectExpr(*ATTEMPT_KEY, "psp", "success", "split", "prob")


def holdout_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare isotonic and sigmoid calibration of the same trees by AUC and Brier score on held-out purchases."""
    out = OutputFolder.for_job(spark, "holdout_metrics", out_dir)
    attempts, providers = prepare_training(out, data_dir, fixed_configs, settings)
    train_with_folds = with_folds(
        attempts.where("split = 'train'"), providers, settings
    )
    nodes = cross_fit(train_with_folds, fixed_configs(providers, settings), settings)

    def evaluate(method: str) -> DataFrame:
        model = SuccessModel.from_nodes(
            build_calibrated_model(nodes, method, settings), settings
        )
        metrics = compute_test_metrics(attempts, providers, model)
        return metrics.selectExpr("psp", f"'{method}' AS method", *metrics.columns[1:])

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(evaluate, method) for method in CALIBRATION_METHODS)
        ),
    )


def grid_configs(
    providers: Sequence[str], settings: Settings
) -> dict[str, list[TreeLimits]]:
    return dict.fromkeys(providers, settings.grid)


def prepare_training(
    out: OutputFolder,
    data_dir: str,
    build_configs: Callable[[Sequence[str], Settings], dict],
    settings: Settings,
) -> tuple[DataFrame, list[str]]:
    """Validate the model size, then return ``split_features`` for the attempt log and the provider list."""
    providers = read_schedule(out.spark, data_dir).providers
    check_model_size(build_configs(providers, settings), settings)
    return (
        split_features(
            out, ATTEMPTS.read(out.spark, data_dir), settings, session_columns=()
        ),
        providers,
    )


def split_features(
    out: OutputFolder,
    attempt_log: DataFrame,
    settings: Settings,
    session_columns: Sequence[str] = ("previous",),
) -> DataFrame:
    """Return all valid attempts with their features, train/test ``split`` and ``session_columns``."""
    attempts = materialize_features(
        out, attempt_log, settings, ["any_success", *session_columns]
    )
    return attempts.selectExpr(
        "*",
        f"{build_split_expr(attempts.where('attempt_number = 1'), settings)} AS split",
    )


def tune(
    out: OutputFolder, attempts: DataFrame, providers: Sequence[str], settings: Settings
) -> TuningResult:
    configs = grid_configs(providers, settings)
    train_df = attempts.where("split = 'train'")
    nodes = out.table(
        "grid_trees",
        lambda: cross_fit(with_folds(train_df, providers, settings), configs, settings),
    )
    trials = out.table("trials", lambda: build_cv_trials(nodes, configs, settings))
    return TuningResult(
        nodes,
        trials,
        out.table(
            "chosen_parameters", lambda: select_simplest_within_one_se(trials, ["psp"])
        ),
    )


def _load_or_tune(
    out: OutputFolder, attempts: DataFrame, providers: Sequence[str], settings: Settings
) -> TuningResult:
    """Reuse the tuning results in ``out`` if the cache key matches, otherwise retune. The key is written last."""
    tuning_settings = {name: getattr(settings, name) for name in _TUNING_SETTINGS}
    cache_key = json.dumps(
        [fingerprint(attempts.select(*ATTEMPTS.columns)), providers, tuning_settings]
    )
    marker_path = out.path("_tuned_for")
    if read_text_file(out.spark, marker_path) == cache_key:
        return tune(replace(out, resume=True), attempts, providers, settings)
    write_text_file(out.spark, marker_path, "")
    tuning = tune(out, attempts, providers, settings)
    write_text_file(out.spark, marker_path, cache_key)
    return tuning


def write_tuning_reports(out: OutputFolder, tuning: TuningResult) -> None:
    # Each provider has only one row per grid configuration, so its results fit in a single file.
    results = tuning.results().repartition("psp")
    sorted_results = results.sortWithinPartitions(
        "psp", desc_nulls_last("cv_auc_mean"), "config_id"
    )
    untuned = tuning.chosen.where("trial_id IS NULL").select("psp")
    run_concurrently(
        out.spark,
        lambda: out.sheet("tuning_by_provider_csv", sorted_results, split_by=["psp"]),
        lambda: out.sheet("tuning_csv", sorted_results),
        lambda: out.problems(
            "untuned_providers",
            untuned,
            "too few attempts to tune {names}",
            names=_PROVIDER_NAMES_EXPR,
        ),
    )


def save_tuned_model(
    out: OutputFolder, tuning: TuningResult, settings: Settings
) -> DataFrame:
    """Calibrate the selected configurations' fold trees, already fitted during tuning, and save them as ``model``."""
    parameters = tuning.chosen.where("trial_id IS NOT NULL").withColumnRenamed(
        "trial_id", "config_id"
    )
    nodes = tuning.nodes.join(parameters, ["psp", "config_id"], "left_semi")
    metadata = parameters.withColumn("calibration", lit(settings.calibration))
    return save_model(
        out.subfolder("model"),
        build_calibrated_model(nodes, settings.calibration, settings),
        metadata,
    )


def write_model_reports(
    out: OutputFolder,
    attempts: DataFrame,
    providers: Sequence[str],
    nodes: DataFrame,
    model: SuccessModel,
) -> None:
    def write_metrics() -> None:
        metrics = out.table(
            "test_metrics", lambda: compute_test_metrics(attempts, providers, model)
        )
        without_model = metrics.where(~col("psp").isin(model.providers)).select(
            "psp", "n_train"
        )
        out.problems(
            "providers_without_model",
            without_model,
            "no model for {names}",
            names=_PROVIDER_NAMES_EXPR,
        )

    run_concurrently(
        out.spark,
        write_metrics,
        lambda: out.table("rules", lambda: extract_decision_rules(nodes)),
    )


def compute_test_metrics(
    attempts: DataFrame, providers: Sequence[str], model: SuccessModel
) -> DataFrame:
    """Return train/test attempt counts and the test-set AUC and Brier score for each provider."""
    split_counts = attempts.groupBy("psp").agg(
        expr("count(*) AS n"),
        expr("count_if(split = 'train') AS n_train"),
        expr("count_if(split = 'test') AS n_test"),
    )
    metrics = compute_model_metrics(
        score_known_providers(attempts.where("split = 'test'"), model), ["psp"]
    )
    provider_counts = reindex_by_provider(
        split_counts, providers, ["n", "n_train", "n_test"]
    )
    return provider_counts.join(metrics.select("psp", "auc", "brier"), "psp", "left")
