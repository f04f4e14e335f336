"""The end-to-end routing study as a single resumable job."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from payroute.operators import comparison
from payroute.operators.economics import FeeSchedule
from payroute.operators.features import get_feature_columns
from payroute.operators.quality import fingerprint, get_invalid_attempts
from payroute.operators.routing import Router
from payroute.operators.sessions import Sessions
from payroute.operators.tuning import auc_by_depth, with_depth_stability
from payroute.plans.description import write_descriptive_tables
from payroute.plans.evaluation import write_evaluation, write_outcomes
from payroute.plans.inputs import read_schedule
from payroute.plans.profiling import write_profile
from payroute.plans.success_rates import write_rate_reports
from payroute.plans.training import (
    TuningResult,
    grid_configs,
    save_tuned_model,
    split_features,
    tune,
    write_model_reports,
    write_tuning_reports,
)
from payroute.runtime import run_concurrently
from payroute.settings import DEFAULTS, Settings
from payroute.sources.outputs import OutputFolder
from payroute.sources.tables import ATTEMPTS
from payroute.trees.model import SuccessModel, check_model_size


def run_routing_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Tune and calibrate models from the raw log and evaluate their gain over logged routing on held-out purchases.

    Each stage writes its output under ``out_dir``. Rerunning after an interruption reuses completed
    outputs and computes the rest; resuming fails if the log contents, fees or settings have changed.
    The monthly gain covers only the test set, not all traffic.
    """
    out = OutputFolder.for_job(spark, "run_routing_study", out_dir, resume=True)
    raw_attempts, schedule = run_concurrently(
        spark,
        lambda: ATTEMPTS.read(spark, data_dir),
        lambda: read_schedule(spark, data_dir),
    )
    check_model_size(grid_configs(schedule.providers, settings), settings)
    out.pin(
        {"log": fingerprint(raw_attempts), "fees": list(schedule.fees.items())}
        | asdict(settings)
    )

    attempts = split_features(out, raw_attempts, settings)
    return run_concurrently(
        spark,
        lambda: _train_and_evaluate(out, attempts, schedule, settings),
        lambda: out.table("quarantine", get_invalid_attempts(raw_attempts)),
        lambda: out.sheet(
            "features_csv", attempts.selectExpr(*get_feature_columns(settings))
        ),
        lambda: write_profile(
            out.subfolder("profile"), raw_attempts, Sessions.of(attempts)
        ),
        lambda: write_rate_reports(out.subfolder("success_rates"), attempts),
        lambda: write_descriptive_tables(
            out.subfolder("description"), raw_attempts, attempts, settings
        ),
    )[0]


def _train_and_evaluate(
    out: OutputFolder, attempts: DataFrame, schedule: FeeSchedule, settings: Settings
) -> DataFrame:
    tuning_out = out.subfolder("tuning")
    evaluation_out = out.subfolder("evaluation")
    tuning = tune(tuning_out, attempts, schedule.providers, settings)
    nodes = save_tuned_model(out, tuning, settings)
    router = Router(SuccessModel.from_nodes(nodes, settings), schedule, settings)
    test_sessions = Sessions.of(
        attempts.where("split = 'test'"), round(attempts.count() * settings.test_share)
    )
    return run_concurrently(
        out.spark,
        lambda: _evaluate(evaluation_out, test_sessions, router),
        lambda: evaluation_out.table(
            "cost_sensitivity", lambda: comparison.cost_sweep(test_sessions, router)
        ),
        lambda: write_model_reports(
            out, attempts, schedule.providers, nodes, router.model
        ),
        lambda: _describe_tuning(tuning_out, tuning, settings),
    )[0]


def _describe_tuning(
    out: OutputFolder, tuning: TuningResult, settings: Settings
) -> None:
    write_tuning_reports(out, tuning)
    out.table("auc_by_depth", lambda: auc_by_depth(tuning.trials, ["psp"], settings))
    out.table("diagnostics", lambda: with_depth_stability(tuning.trials, ["psp"]))


def _evaluate(out: OutputFolder, sessions: Sessions, router: Router) -> DataFrame:
    outcomes = write_outcomes(out, sessions, router, "route", "logged_route")
    providers = router.schedule.providers
    return run_concurrently(
        out.spark,
        lambda: write_evaluation(out, outcomes, router.settings),
        lambda: out.table(
            "attempts_needed", lambda: comparison.attempts_needed(outcomes)
        ),
        lambda: out.table(
            "gain_histogram", lambda: comparison.gain_histogram(outcomes)
        ),
        lambda: out.table(
            "provider_mix",
            lambda: comparison.provider_shares(
                sessions.attempts(), outcomes, providers
            ),
        ),
    )[0]
