"""Compute incremental changes to stored tables from new and corrected attempts, reading only the affected data."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, percentile_approx

from payroute.functions.clock import time_bucket
from payroute.operators.quality import valid_attempts
from payroute.operators.rates import count_outcomes, roll_up_counts
from payroute.operators.sessions import (
    NO_PRIOR_SUCCESS,
    SESSION_KEY,
    Sessions,
    transaction_key,
)
from payroute.runtime import staged
from payroute.settings import DEFAULTS, Settings
from payroute.sieve import prefilter_by_keys
from payroute.sources.tables import ATTEMPTS, UPDATES, Table

CURRENT_ATTEMPTS = Table(
    "attempts",
    {
        **ATTEMPTS.types,
        "merge_action": "string",
        "update_id": "bigint",
        "received_at": "timestamp_ntz",
    },
)

# The time buckets in which a session starts and ends. Each bucket is as wide as the session gap.
SESSION_RANGE_COLUMNS = ("first_cell", "last_cell")

# Session columns that ``sessions_near`` requires on a stored attempt.
SESSION_TYPES = {
    "transaction_key": "string",
    "purchase_group": "string",
    "attempt_number": "bigint",
    "first_ts": "timestamp_ntz",
    "n_rows": "bigint",
    **dict.fromkeys(SESSION_RANGE_COLUMNS, "bigint"),
}

# A long session is joined in chunks of this many attempts, so that no single task processes all of it.
ROWS_PER_CHUNK = 100_000

# Ranges become a scan predicate; merging the closest ranges keeps it short.
MAX_RANGES = 32


def compute_covering_ranges(
    df: DataFrame, value_expr: str, margin: int = 0
) -> list[tuple[int, int]]:
    """Return a few ranges that cover every value of the integer expression ``value_expr``, padded by ``margin``.

    Values are grouped into at most about 1,400 bins that widen with their distance from the median. A very
    late row therefore gets its own range instead of widening the range of the other rows.
    """
    values = df.selectExpr(f"{value_expr} AS place").where("place IS NOT NULL")
    (median,) = values.agg(percentile_approx("place", 0.5, 100)).first()
    if median is None:
        return []
    distance = f"(CAST(place AS decimal(20, 0)) - ({median}))"
    bin_id = expr(f"floor(16 * sign({distance}) * log1p(abs({distance})))")
    bins = sorted(
        row[1:]
        for row in values.groupBy(bin_id).agg(F.min("place"), F.max("place")).collect()
    )
    gaps = sorted(
        ((end, start) for (_, end), (start, _) in pairwise(bins)),
        key=lambda gap: gap[0] - gap[1],
    )
    retained_gaps = sorted(
        gap for gap in gaps[: MAX_RANGES - 1] if gap[1] - gap[0] > 2 * margin + 1
    )
    edges = [bins[0][0], *(edge for gap in retained_gaps for edge in gap), bins[-1][1]]
    return [
        (low - margin, high + margin)
        for low, high in zip(edges[::2], edges[1::2], strict=True)
    ]


def get_new_records(batch: DataFrame, stored: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate ``batch`` and drop ids that are already stored. Rows with the same id are assumed identical."""
    deduplicated = batch.distinct()
    # Semi-joining against the batch lets Spark broadcast its ids and avoid shuffling the stored table.
    existing_ids = stored.select(id_column).join(deduplicated, id_column, "left_semi")
    return deduplicated.join(existing_ids, id_column, "left_anti")


def init_current_attempts(log: DataFrame) -> DataFrame:
    """Build the initial ``CURRENT_ATTEMPTS`` from the log: one row per ``tx_id``, with no updates applied."""
    # Only rows with a repeated id can be duplicates, so for all other rows only the id is shuffled.
    possible_duplicates, unique = prefilter_by_keys(
        log, log.groupBy("tx_id").count().where("count > 1"), ["tx_id"]
    )
    deduplicated = unique.union(possible_duplicates.distinct())
    return deduplicated.selectExpr(
        "*", "'kept' AS merge_action", "NULL AS update_id", "NULL AS received_at"
    )


def resolve_upserts(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the ``CURRENT_ATTEMPTS`` rows to upsert, each with the previous row (or null) as ``replaced``.

    The latest ``received_at`` wins, with ties broken by the highest ``update_id``. Updates that are not newer
    than the stored version are ignored, so applying them is idempotent and independent of batch order.
    """
    latest_expr = expr(
        f"max_by(struct({', '.join(UPDATES.columns)}), struct(received_at, update_id)) AS newest"
    )
    latest_updates = updates.groupBy("tx_id").agg(latest_expr).select("newest.*")
    stored = prefilter_by_keys(current, updates, ["tx_id"]).may_match
    joined = latest_updates.join(
        stored.selectExpr("tx_id", "struct(*) AS replaced"), "tx_id", "left"
    )
    is_newer = """replaced.update_id IS NULL OR received_at > replaced.received_at
        OR (received_at = replaced.received_at AND update_id > replaced.update_id)"""
    action = "IF(replaced.merge_action IN ('kept', 'updated'), 'updated', 'inserted') AS merge_action"
    return (
        joined.where(is_newer)
        .selectExpr("*", action)
        .selectExpr(*CURRENT_ATTEMPTS.columns, "replaced")
    )


def count_daily_outcomes(attempts: DataFrame) -> DataFrame:
    """Count the outcomes of valid attempts per ``psp`` and ``attempt_date``."""
    return count_outcomes(
        valid_attempts(attempts), "psp", expr("date(tmsp) AS attempt_date")
    )


def update_daily_counts(daily_counts: DataFrame, upserts: DataFrame) -> DataFrame:
    """Return updated counts for the days affected by ``resolve_upserts`` output; a day left empty has ``n`` = 0."""
    keys = ["psp", "attempt_date"]
    retractions = count_daily_outcomes(upserts.select("replaced.*")).selectExpr(
        *keys, "-n AS n", "-n_success AS n_success"
    )
    deltas = count_daily_outcomes(upserts).unionByName(retractions)
    return roll_up_counts(
        daily_counts.join(deltas, keys, "left_semi")
        .select(*deltas.columns)
        .unionByName(deltas),
        *keys,
    )


def with_bucket_range(sessions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the ``SESSION_RANGE_COLUMNS``, derived from ``first_ts`` and ``last_ts``."""
    buckets = (
        expr(time_bucket(column, settings.session_gap_seconds))
        for column in ("first_ts", "last_ts")
    )
    return sessions.withColumns(dict(zip(SESSION_RANGE_COLUMNS, buckets, strict=True)))


def get_affected_bucket_ranges(
    attempts: DataFrame, settings: Settings = DEFAULTS
) -> list[tuple[int, int]]:
    """Return time bucket ranges; the valid ``attempts`` can only affect sessions that overlap one of them."""
    return compute_covering_ranges(
        valid_attempts(attempts),
        time_bucket("tmsp", settings.session_gap_seconds),
        margin=1,
    )


def sessions_near(
    stored: DataFrame, attempts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all stored rows of every session that one of the valid ``attempts`` could belong to, join or leave.

    ``stored`` has the ``SESSION_TYPES`` columns and may be compacted. Joining on key and time bucket
    spreads a hot key over many tasks and skips its sessions in other time ranges.
    """
    bucket = time_bucket("tmsp", settings.session_gap_seconds)
    adjacent_buckets = expr(f"explode(sequence({bucket} - 1, {bucket} + 1)) AS cell")
    affected_buckets = (
        valid_attempts(attempts)
        .select(transaction_key().alias("transaction_key"), adjacent_buckets)
        .distinct()
    )
    spanned_buckets = "explode(sequence(first_cell, last_cell)) AS cell"
    session_buckets = stored.where("attempt_number = 1").selectExpr(
        *SESSION_KEY, "n_rows", spanned_buckets
    )
    matched = session_buckets.join(
        affected_buckets, ["transaction_key", "cell"], "left_semi"
    )
    affected_sessions = staged(matched.select(*SESSION_KEY, "n_rows").distinct())
    chunks = affected_sessions.selectExpr(
        *SESSION_KEY, f"explode(sequence(0, n_rows div {ROWS_PER_CHUNK})) AS stretch"
    )
    candidates = prefilter_by_keys(
        stored, affected_sessions, SESSION_KEY
    ).may_match.selectExpr("*", f"attempt_number div {ROWS_PER_CHUNK} AS stretch")
    return candidates.join(chunks, [*SESSION_KEY, "stretch"]).select(*stored.columns)


def compact_sessions(sessions: Sessions, max_attempts: int) -> DataFrame:
    """Truncate each session at its first success or at attempt ``max_attempts``, whichever comes first.

    New attempts only extend and merge sessions, so a dropped attempt can never move before either
    cutoff. The attempt at the cutoff represents the rest of its session through ``stands_for`` (row count)
    and ``until`` (end time), which keeps the state of an unbounded session small.
    """
    is_cutoff = f"success = 1 OR attempt_number = {max_attempts}"
    represented_count = f"IF({is_cutoff}, n_rows - attempt_number + 1, 1) AS stands_for"
    retained = sessions.where(
        f"{NO_PRIOR_SUCCESS} AND attempt_number <= {max_attempts}"
    ).attempts()
    return retained.selectExpr(
        "*", represented_count, f"IF({is_cutoff}, last_ts, tmsp) AS until"
    )
