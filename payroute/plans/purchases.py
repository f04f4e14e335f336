"""Jobs that sessionize attempts into purchases and analyze retry behavior."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from payroute.operators import purchases
from payroute.operators.features import ATTEMPT_KEY
from payroute.operators.sessions import NO_PRIOR_SUCCESS
from payroute.plans.inputs import read_sessions
from payroute.settings import DEFAULTS, Settings
from payroute.sources.tables import ATTEMPTS


def sessionize_attempts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign a purchase session and attempt number to each valid attempt."""
    attempts = read_sessions(spark, data_dir, settings).attempts()
    return attempts.selectExpr(
        *ATTEMPT_KEY, "tmsp", "transaction_key", "new_group", "group_id"
    )


def attempts_until_first_success(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each purchase's attempts up to and including its first success."""
    return (
        read_sessions(spark, data_dir, settings)
        .where(NO_PRIOR_SUCCESS)
        .attempts()
        .selectExpr(*ATTEMPT_KEY, "psp", "success")
    )


def retried_session_attempts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all attempts for purchases with at least one retry."""
    retried = read_sessions(spark, data_dir, settings).where("n_rows > 1").attempts()
    return retried.selectExpr(*ATTEMPT_KEY, "tmsp", "psp", "success", "n_rows")


def session_context(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one record per purchase with its first-attempt features and an ordered list of all attempts."""
    return purchases.build_purchase_records(
        read_sessions(spark, data_dir, settings), settings
    )


def session_attempt_pages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Paginate each purchase's attempts (1,000 per page) to handle sessions too large for one record."""
    return purchases.paginate_session_attempts(read_sessions(spark, data_dir, settings))


def session_length_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the distribution of attempts per purchase."""
    return purchases.count_sessions_by_length(read_sessions(spark, data_dir, settings))


def success_by_attempt_number(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the success rate by attempt number, grouping attempts 13 and later into one bucket."""
    return purchases.compute_success_by_attempt_number(
        read_sessions(spark, data_dir, settings)
    )


def provider_switch_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how often retried purchases change provider."""
    return purchases.compute_switch_rate(read_sessions(spark, data_dir, settings))


def provider_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize provider transitions after a failure and their success rates, including same-provider retries."""
    return purchases.compute_provider_transitions(
        read_sessions(spark, data_dir, settings)
    )


def session_gap_sensitivity(
    spark: SparkSession,
    data_dir: str,
    gaps: Sequence[int] = (60, 300, 600, 1800),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Measure the sensitivity of sessionization to the session gap threshold."""
    return purchases.compute_gap_sensitivity(
        ATTEMPTS.read(spark, data_dir), gaps, settings
    )
