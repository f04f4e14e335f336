"""Maintain running cost totals per session, so that processing a new attempt is independent of session length.

A session is charged for its failures up to its first success. New attempts only extend and merge sessions,
so the first success can only move earlier. When it does, the failures that now follow it are read back
and retracted from the totals. Each failure is retracted at most once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, zeroifnull

from payroute.functions.clock import time_bucket
from payroute.operators.economics import FeeSchedule, profit
from payroute.operators.quality import valid_attempts
from payroute.operators.sessions import purchase_group, transaction_key
from payroute.operators.upkeep import SESSION_RANGE_COLUMNS, with_bucket_range
from payroute.runtime import repartition_by
from payroute.settings import Settings
from payroute.sieve import prefilter_by_keys
from payroute.sources.tables import Table

# Decimals can be added and subtracted without accumulating rounding errors.
MONEY_TYPE = "decimal(30,12)"

OUTCOME_TYPES = {
    "purchase_group": "string",
    "first_ts": "timestamp_ntz",
    "last_ts": "timestamp_ntz",
    "n_rows": "bigint",
    "n_attempts": "bigint",
    "success": "boolean",
    "total_cost": "double",
    "profit": "double",
}
SESSION_TOTALS = Table(
    "sessions",
    {
        **OUTCOME_TYPES,
        **dict.fromkeys(SESSION_RANGE_COLUMNS, "bigint"),
        "transaction_key": "string",
        "first_success": f"struct<tmsp: timestamp_ntz, tx_id: bigint, fee: {MONEY_TYPE}>",
        "n_failures": "bigint",
        "n_unpriced": "bigint",
        "failure_fees": MONEY_TYPE,
    },
)
# Failures that were charged to their session at ingestion time.
FAILURES = Table(
    "failures",
    {
        "transaction_key": "string",
        "cell": "bigint",
        "tmsp": "timestamp_ntz",
        "tx_id": "bigint",
        "fee": MONEY_TYPE,
    },
)

_SUM_COLUMNS = ("n_failures", "n_unpriced", "failure_fees")
_ATTEMPT_STRUCT = "struct(tmsp, tx_id, fee)"
_BUCKET_KEY = ["transaction_key", "cell"]


def price_new_attempts(
    batch: DataFrame, schedule: FeeSchedule, settings: Settings
) -> DataFrame:
    """Return valid attempts with ``success`` and the ``FAILURES`` columns; ``fee`` is null for unknown providers."""
    bucket = time_bucket("tmsp", settings.session_gap_seconds)
    fee = f"CAST({schedule.total()} AS {MONEY_TYPE})"
    keyed = valid_attempts(batch).withColumn("transaction_key", transaction_key())
    return keyed.selectExpr(
        "transaction_key",
        f"{bucket} AS cell",
        "tmsp",
        "tx_id",
        f"{fee} AS fee",
        "success",
    )


def link_affected_runs(
    stored: DataFrame, new_attempts: DataFrame, settings: Settings, min_tasks: int = 1
) -> DataFrame:
    """Return the runs of every affected session, with the session's new ``start`` and first success (``winner``).

    A run is either all new attempts for one key in one time bucket (``cell``), or a stored session, whose
    ``cell`` is null. Even the hottest key therefore adds at most two rows per bucket to the windows here.
    A new run carries the totals of all its failures, and ``is_cut`` is set if ``winner`` may precede some of them.
    """
    new_runs = new_attempts.groupBy(*_BUCKET_KEY).agg(
        expr("min(tmsp) AS first_ts"),
        expr("max(tmsp) AS last_ts"),
        expr("count(*) AS n_rows"),
        expr(f"min(IF(success = 1, {_ATTEMPT_STRUCT}, NULL)) AS first_success"),
        expr("max(IF(success = 0, tmsp, NULL)) AS last_failure"),
        expr("count_if(success = 0) AS n_failures"),
        expr("count_if(success = 0 AND fee IS NULL) AS n_unpriced"),
        expr("sum(IF(success = 0, fee, NULL)) AS failure_fees"),
    )
    stored_runs = stored.select(
        "transaction_key",
        "first_ts",
        "last_ts",
        "n_rows",
        "first_success",
        *_SUM_COLUMNS,
    )
    candidates = prefilter_by_keys(
        stored_runs, new_attempts, ["transaction_key"]
    ).may_match
    runs = repartition_by(
        candidates.unionByName(new_runs, allowMissingColumns=True),
        "transaction_key",
        min_tasks,
    )
    key_window = "PARTITION BY transaction_key ORDER BY first_ts, cell"
    previous_end = f"max(last_ts) OVER ({key_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    continues_session = f"first_ts <= {previous_end} + INTERVAL '{settings.session_gap_seconds}' SECOND AS continues"
    session_window = "(PARTITION BY transaction_key, start)"
    return (
        runs.selectExpr("*", continues_session)
        .selectExpr(
            "*", f"max(IF(continues, NULL, first_ts)) OVER ({key_window}) AS start"
        )
        .selectExpr(
            "*",
            f"min(first_success) OVER {session_window} AS winner",
            f"bool_or(cell IS NOT NULL) OVER {session_window} AS changes",
            f"count(*) OVER {session_window} = 1 AS is_alone",
        )
        .where("changes")
        .selectExpr("*", "(winner.tmsp <= last_failure) IS TRUE AS is_cut")
    )


def get_superseded_sessions(runs: DataFrame, settings: Settings) -> DataFrame:
    """Return the stored sessions in ``runs``, with the ``purchase_group`` and bucket range they are stored under."""
    return with_bucket_range(runs.where("cell IS NULL"), settings).withColumn(
        "purchase_group", purchase_group()
    )


def get_failures_before_success(new_attempts: DataFrame, runs: DataFrame) -> DataFrame:
    """Return new failures that precede any success in their session; ``start`` is set only for ``is_cut`` runs."""
    truncated_runs = runs.where("is_cut").select(*_BUCKET_KEY, "start", "winner")
    candidates, unmatched = prefilter_by_keys(
        new_attempts.where("success = 0"), truncated_runs, _BUCKET_KEY
    )
    charged = candidates.join(truncated_runs, _BUCKET_KEY, "left").where(
        f"winner IS NULL OR {_ATTEMPT_STRUCT} < winner"
    )
    return charged.unionByName(unmatched, allowMissingColumns=True)


def get_invalidated_buckets(runs: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per time bucket in which a stored session may have charged failures after its new first success."""
    stored = runs.where("cell IS NULL")
    invalidated = stored.where(
        "n_failures > 0 AND winner.tmsp <= last_ts AND NOT winner <=> first_success"
    )
    time_bounds = (
        "greatest(first_ts, winner.tmsp)",
        "coalesce(first_success.tmsp, last_ts)",
    )
    first_bucket, last_bucket = (
        time_bucket(bound, settings.session_gap_seconds) for bound in time_bounds
    )
    buckets = f"explode(sequence({first_bucket}, {last_bucket})) AS cell"
    return invalidated.selectExpr(
        "transaction_key", buckets, "start", "winner", "first_success"
    )


def get_retracted_failures(stored_failures: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return stored failures in the invalidated ``buckets`` that lie between the new and previous first success."""
    joined = prefilter_by_keys(stored_failures, buckets, _BUCKET_KEY).may_match.join(
        buckets, _BUCKET_KEY
    )
    return joined.where(
        f"{_ATTEMPT_STRUCT} > winner AND (first_success IS NULL OR {_ATTEMPT_STRUCT} < first_success)"
    )


def compute_session_totals(
    runs: DataFrame, charged: DataFrame, retracted: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate ``runs`` into one ``SESSION_TOTALS`` row per session.

    Failures of ``is_cut`` runs are recounted. Most sessions are a single untruncated run and skip the extra shuffle.
    """
    sums = (f"IF(is_cut, NULL, {name}) AS {name}" for name in _SUM_COLUMNS)
    columns = ["transaction_key", "start", "last_ts", "n_rows", "winner.*", *sums]
    is_full_session = expr("is_alone AND NOT is_cut")
    partial_totals = runs.where(~is_full_session).selectExpr(*columns)
    for failures, sign in ((charged.where("start IS NOT NULL"), 1), (retracted, -1)):
        deltas = (
            f"{sign} AS n_failures",
            f"{sign} * int(fee IS NULL) AS n_unpriced",
            f"{sign} * fee AS failure_fees",
        )
        partial_totals = partial_totals.unionByName(
            failures.selectExpr("transaction_key", "start", *deltas), True
        )
    aggregated = partial_totals.groupBy("transaction_key", "start").agg(
        *(F.max(name).alias(name) for name in ("last_ts", "tmsp", "tx_id", "fee")),
        *(F.sum(name).alias(name) for name in ("n_rows", *_SUM_COLUMNS)),
    )
    sessions = aggregated.unionByName(
        runs.where(is_full_session).selectExpr(*columns)
    ).withColumnRenamed("start", "first_ts")
    totals = sessions.withColumns({name: zeroifnull(name) for name in _SUM_COLUMNS})
    has_success = "tmsp IS NOT NULL"
    cost = f"IF(n_unpriced = 0, double(failure_fees) + IF({has_success}, double(fee), 0D), NULL)"
    return with_bucket_range(totals, settings).withColumns(
        {
            "purchase_group": purchase_group(),
            "first_success": expr(f"IF({has_success}, {_ATTEMPT_STRUCT}, NULL)"),
            "n_attempts": expr(f"n_failures + int({has_success})"),
            "success": expr(has_success),
            "total_cost": expr(cost),
            "profit": expr(profit(has_success, cost, settings)),
        }
    )
