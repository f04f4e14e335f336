"""Feature engineering jobs for logged attempts and new checkout requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from payroute.operators.features import (
    feature_table,
    get_valid_requests,
    with_calendar,
    with_features,
)
from payroute.operators.quality import get_invalid_attempts
from payroute.operators.sessions import SESSION_KEY, Sessions, sessionize
from payroute.runtime import run_concurrently
from payroute.settings import DEFAULTS, Settings
from payroute.sources.outputs import OutputFolder
from payroute.sources.tables import ATTEMPTS, PAYMENT_COLUMNS, REQUESTS


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the feature table from the raw log, with one row per valid attempt.

    Writes ``features`` (also exported as ``features_csv``) and sends invalid rows to ``quarantine``.
    """
    out = OutputFolder.for_job(spark, "build_feature_table", out_dir)
    raw_attempts = ATTEMPTS.read(spark, data_dir)
    features, _ = run_concurrently(
        spark,
        lambda: out.table(
            "features", feature_table(sessionize(raw_attempts, settings), settings)
        ),
        lambda: out.table("quarantine", get_invalid_attempts(raw_attempts)),
    )
    out.sheet("features_csv", features)
    return features


def materialize_features(
    out: OutputFolder,
    raw_attempts: DataFrame,
    settings: Settings,
    session_columns: Sequence[str] = ("any_success", "previous"),
) -> DataFrame:
    """Materialize sessionized attempts and add their features, for jobs that read them repeatedly.

    Columns that require a shuffle are written once to ``session_attempts``; the rest are derived on read.
    Each additional column in ``session_columns`` requires a window function over all attempts.
    """
    columns = [
        *ATTEMPTS.columns,
        *SESSION_KEY,
        *session_columns,
        *settings.history_features,
    ]
    stored = out.table(
        "session_attempts",
        lambda: sessionize(raw_attempts, settings).attempts().selectExpr(*columns),
    )
    return with_features(
        Sessions.of(
            stored.selectExpr("*", "n_previous_attempts + 1 AS attempt_number")
        ),
        settings,
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar fields and time-of-day buckets (under both boundary conventions) for every row."""
    return with_calendar(ATTEMPTS.read(spark, data_dir)).drop(*PAYMENT_COLUMNS)


def request_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return valid checkout requests with the same features used in training."""
    return get_valid_requests(REQUESTS.read(spark, data_dir), settings)
