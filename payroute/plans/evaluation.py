"""Jobs that compare the logged routing with a replay under the model's routing policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payroute.operators import comparison
from payroute.operators.economics import summarize_by_first_provider, session_outcomes
from payroute.operators.replay import LOGGED_COLUMNS, POLICY_COLUMNS, replay
from payroute.operators.routing import Router
from payroute.operators.sessions import Sessions
from payroute.plans.inputs import (
    read_sessions_and_router,
    read_sessions_and_schedule,
    read_valid_attempts,
)
from payroute.runtime import run_concurrently
from payroute.settings import DEFAULTS, Settings
from payroute.sources.outputs import OutputFolder

_UNPRICED_SESSIONS_MESSAGE = (
    "sessions that cannot be priced, since they used a provider without fees: {n}"
)


def logged_outcomes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the actual cost and profit of each purchase. Writes ``outcomes`` and ``unpriced_sessions``."""
    out = OutputFolder.for_job(spark, "logged_outcomes", out_dir)
    outcomes = out.table(
        "outcomes",
        session_outcomes(
            *read_sessions_and_schedule(spark, data_dir, settings), settings
        ),
    )
    out.problems(
        "unpriced_sessions",
        outcomes.where("profit IS NULL").select("purchase_group"),
        _UNPRICED_SESSIONS_MESSAGE,
    )
    return outcomes


def first_provider_economics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate purchase success rate, cost and profit by the first provider attempted."""
    return summarize_by_first_provider(
        *read_sessions_and_schedule(spark, data_dir, settings), settings
    )


def evaluate_routing_policy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare model and logged routing on success, attempts, cost, profit and monthly gain.

    Writes per-session ``outcomes`` (also exported as ``outcomes_csv``), ``comparison``, ``paired_test``,
    ``outcome_sources``, and the ``unpriced_sessions`` excluded from the comparison.
    """
    out = OutputFolder.for_job(spark, "evaluate_routing_policy", out_dir)
    outcomes = write_outcomes(out, *read_sessions_and_router(spark, data_dir, settings))
    return write_evaluation(out, outcomes, settings)


def write_outcomes(
    out: OutputFolder, sessions: Sessions, router: Router, *extra_columns: str
) -> DataFrame:
    """Replay ``sessions`` once and materialize the result as ``outcomes`` for downstream reports."""
    columns = [*POLICY_COLUMNS, *LOGGED_COLUMNS, *extra_columns]
    return out.table("outcomes", lambda: replay(sessions, router).selectExpr(*columns))


def write_evaluation(
    out: OutputFolder, outcomes: DataFrame, settings: Settings
) -> DataFrame:
    """Write the evaluation reports for ``outcomes`` and return the ``comparison`` table.

    Interpret it alongside ``outcome_sources``: the more outcomes are simulated from the model's own
    predictions, the more the gain and its p-value depend on the model's accuracy.
    """
    unpriced = outcomes.where("logged_profit IS NULL").select("purchase_group")
    return run_concurrently(
        out.spark,
        lambda: out.table(
            "comparison", comparison.compare_routings(outcomes, settings)
        ),
        lambda: out.table("paired_test", comparison.profit_test(outcomes)),
        lambda: out.table("outcome_sources", comparison.outcome_sources(outcomes)),
        lambda: out.sheet("outcomes_csv", outcomes.selectExpr(*POLICY_COLUMNS)),
        lambda: out.problems("unpriced_sessions", unpriced, _UNPRICED_SESSIONS_MESSAGE),
    )[0]


def cost_sensitivity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute success and profit across a range of assumed opportunity costs. Writes ``cost_sensitivity``."""
    out = OutputFolder.for_job(spark, "cost_sensitivity", out_dir)
    return out.table(
        "cost_sensitivity",
        comparison.cost_sweep(*read_sessions_and_router(spark, data_dir, settings)),
    )


def _run_replay(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return replay(*read_sessions_and_router(spark, data_dir, settings))


def policy_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the counterfactual cost and profit of each logged purchase under model routing."""
    return _run_replay(spark, data_dir, settings).selectExpr(*POLICY_COLUMNS)


def paired_profit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each comparable purchase's profit under model and logged routing, and the difference."""
    paired = comparison.filter_comparable_sessions(
        _run_replay(spark, data_dir, settings)
    )
    return paired.selectExpr(
        "purchase_group", "profit AS policy_profit", "logged_profit", "diff"
    )


def paired_profit_test(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test whether profit per purchase differs between model and logged routing."""
    return comparison.profit_test(_run_replay(spark, data_dir, settings))


def profit_diff_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a histogram of the profit difference per purchase."""
    return comparison.gain_histogram(_run_replay(spark, data_dir, settings))


def uplift_by_segment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the uplift from model routing by country, card and 3-D Secure segment."""
    return comparison.segment_uplift(_run_replay(spark, data_dir, settings))


def outcome_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how much of the evaluation uses logged outcomes versus predicted probabilities."""
    return comparison.outcome_sources(_run_replay(spark, data_dir, settings))


def policy_attempt_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the distribution of attempts per purchase under model and logged routing."""
    return comparison.attempts_needed(_run_replay(spark, data_dir, settings))


def provider_mix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare provider shares of first, second and later attempts under model and logged routing."""
    sessions, router = read_sessions_and_router(spark, data_dir, settings)
    attempts = read_valid_attempts(spark, data_dir)
    return comparison.provider_shares(
        attempts, replay(sessions, router), router.schedule.providers
    )
