"""Reports on the archive of past tuning runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payroute.operators import tuning
from payroute.runtime import run_concurrently
from payroute.settings import DEFAULTS, Settings
from payroute.sources.outputs import OutputFolder
from payroute.sources.spreadsheet import read_csv
from payroute.sources.tables import TRIALS

_TRIAL_GROUP_KEY = ["run_id", "psp"]
_SCORE_COLUMNS = [*tuning.LIMIT_COLUMNS, "cv_auc_mean", "cv_auc_se", "n_leaves"]


def _read_trials(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return tuning.score_trials(TRIALS.read(spark, data_dir), settings)


def top_configs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top ten configurations per run and provider."""
    top_trials = tuning.select_top_trials(
        _read_trials(spark, data_dir, settings), _TRIAL_GROUP_KEY
    )
    return top_trials.selectExpr(
        *_TRIAL_GROUP_KEY, "place", "trial_id", *_SCORE_COLUMNS
    )


def select_one_se(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the simplest configuration within one standard error of the best for each run and provider."""
    selected = tuning.select_simplest_within_one_se(
        _read_trials(spark, data_dir, settings), _TRIAL_GROUP_KEY
    )
    return selected.drop(
        "class_weight", "cv_auc_se", "train_auc", "overfit_gap", "n_scored"
    )


def save_chosen_parameters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save the selected parameters and supporting metrics for each run and provider, and read them back.

    Writes ``chosen_parameters``. Run/provider pairs with no scored trial are also written to ``untuned_providers``.
    """
    out = OutputFolder.for_job(spark, "save_chosen_parameters", out_dir)
    selected = tuning.select_simplest_within_one_se(
        _read_trials(spark, data_dir, settings), _TRIAL_GROUP_KEY
    )
    saved = out.table("chosen_parameters", selected)
    untuned = saved.where("n_scored = 0").select(*_TRIAL_GROUP_KEY)
    out.problems(
        "untuned_providers", untuned, "providers without a scored trial in a run: {n}"
    )
    return saved.drop("depth", "delta")


def tuning_diagnostics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the AUC, stability metrics, overfit gap and tree size of each scored trial."""
    return tuning.with_depth_stability(
        _read_trials(spark, data_dir, settings), _TRIAL_GROUP_KEY
    ).selectExpr(
        "trial_id",
        *_TRIAL_GROUP_KEY,
        "max_depth",
        "n_leaves",
        "cv_auc_mean",
        "cv_auc_se",
        "overfit_gap",
        "mean_se_at_depth",
    )


def tuning_pivot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot the AUC of class-balanced trials by depth and leaf size, and by depth and split size."""
    balanced_trials = _read_trials(spark, data_dir, settings).where(
        "class_weight = 'balanced'"
    )
    return tuning.auc_by_depth(balanced_trials, _TRIAL_GROUP_KEY, settings)


def export_tuning_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write all trials, sorted by rank within each run, to ``by_provider_csv`` and ``combined_csv``.

    Returns the per-provider files read back as a single DataFrame.
    """
    out = OutputFolder.for_job(spark, "export_tuning_results", out_dir)
    trials = _read_trials(spark, data_dir, settings).selectExpr(
        "trial_id", *_TRIAL_GROUP_KEY, *_SCORE_COLUMNS, "depth"
    )
    ranked = tuning.with_trial_rank(trials, _TRIAL_GROUP_KEY).selectExpr(
        "trial_id", *_TRIAL_GROUP_KEY, "place", *_SCORE_COLUMNS, "depth"
    )
    sorted_trials = ranked.orderBy("psp", "run_id", "place")
    run_concurrently(
        spark,
        lambda: out.sheet("by_provider_csv", sorted_trials, split_by=["psp"]),
        lambda: out.sheet("combined_csv", sorted_trials),
    )
    # Empty partition values are read back as null. Providers are never null, so restore the empty string.
    return read_csv(spark, out.path("by_provider_csv"), ranked.schema).fillna(
        "", ["psp"]
    )
