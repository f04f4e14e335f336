"""Jobs that prepare training data: sample size checks, class weights, train/test splits and folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from payroute.operators.sampling import (
    FoldAssignment,
    compute_class_weights,
    compute_segment_sizes,
    summarize_splits,
    build_split_expr,
)
from payroute.operators.sessions import SESSION_KEY, Sessions
from payroute.plans.inputs import (
    read_schedule,
    read_sessions,
    read_sessions_and_schedule,
    read_valid_attempts,
)
from payroute.runtime import StagedTable, staged
from payroute.settings import DEFAULTS, Settings
from payroute.sources.outputs import OutputFolder
from payroute.sources.tables import ATTEMPTS


def provider_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check which providers have enough successful and failed attempts to train a model."""
    return compute_segment_sizes(
        read_valid_attempts(spark, data_dir),
        read_schedule(spark, data_dir).providers,
        settings,
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that balance failed and successful attempts for each provider."""
    is_known_provider = col("psp").isin(read_schedule(spark, data_dir).providers)
    return compute_class_weights(
        read_valid_attempts(spark, data_dir).where(is_known_provider), "psp"
    )


def split_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Split purchases into train and test sets, stratified by purchase success.

    Writes their attempts to the ``attempts/split=train`` and ``attempts/split=test`` partitions.
    """
    out = OutputFolder.for_job(spark, "split_sessions", out_dir)
    columns = ["attempt_number", "n_rows", "any_success", *ATTEMPTS.columns]
    sessions = StagedTable(
        read_sessions(spark, data_dir, settings)
        .attempts()
        .select(*SESSION_KEY, *columns)
    )
    split_expr = build_split_expr(sessions.rows.where("attempt_number = 1"), settings)
    split_attempts = (
        Sessions.of(sessions.rows)
        .attempts()
        .selectExpr("purchase_group", *columns, f"{split_expr} AS split")
    )
    attempts = out.table("attempts", split_attempts, split_by=["split"])
    sessions.discard()
    return attempts.where("attempt_number = 1").selectExpr(
        "purchase_group", "n_rows", "any_success", "split"
    )


def split_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the size and success rate of the train and test sets, at purchase and attempt level."""
    counts = staged(
        read_sessions(spark, data_dir, settings)
        .summarize(*session_count_aggregates())
        .drop("purchase_group")
    )
    sessions = counts.selectExpr("*", "n_success > 0 AS any_success")
    return summarize_splits(
        sessions.selectExpr("*", f"{build_split_expr(sessions, settings)} AS split")
    )


def assign_folds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each provider's purchases to stratified folds, balancing failure and success counts across folds."""
    sessions, schedule = read_sessions_and_schedule(spark, data_dir, settings)
    groups = staged(
        sessions.where(col("psp").isin(schedule.providers)).summarize(
            *session_count_aggregates(), by=["psp"]
        )
    )
    assignments = FoldAssignment.plan(groups, settings).assign(groups)
    return assignments.selectExpr(
        "psp", "purchase_group", "n_rows", "n_success", "fold"
    )


def session_count_aggregates() -> tuple[Column, Column]:
    return expr("count(*) AS n_rows"), expr("sum(success) AS n_success")
