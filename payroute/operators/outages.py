"""Detect periods in which a provider's success rate was far below the model's prediction for its traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from payroute.functions.clock import hour_start
from payroute.operators.sessions import SESSION_KEY
from payroute.runtime import staged

# An hour is degraded if successes are below this fraction of the expected count by more than the rounding tolerance.
WEAK_SHARE, NOISE = 0.5, 1e-9
# A degraded period is an outage if successes are more than this many standard deviations below the expected count.
OUTAGE_Z_THRESHOLD = 3


def detect_degraded_periods(scored: DataFrame) -> DataFrame:
    """Return one row per run of a provider's degraded hours, given attempts with session columns and ``prob``.

    Hours without attempts are not counted and do not end a period. ``z`` is the number of standard deviations
    by which ``n_success`` is below ``expected``. It is null if every prediction is 0 or 1, which also counts as an
    outage. ``n_purchases`` counts the purchases with a failure in the period, ``n_lost`` those that never succeeded.
    """
    failed_purchase = f"IF(success = 0, struct({', '.join(SESSION_KEY)}, any_success), NULL) AS purchase"
    attempts = staged(
        scored.selectExpr(
            "psp", f"{hour_start('tmsp')} AS hour", "success", "prob", failed_purchase
        )
    )
    degraded_hours = staged(_find_degraded_hours(attempts))

    period_key = ["psp", "first_hour"]
    sums = (
        F.sum(name).alias(name) for name in ("n", "n_success", "expected", "variance")
    )
    totals = degraded_hours.groupBy(*period_key).agg(
        expr("max(hour) AS last_hour"), expr("count(*) AS n_hours"), *sums
    )
    affected = (
        attempts.where("success = 0")
        .join(degraded_hours, ["psp", "hour"])
        .select(*period_key, "purchase.*")
        .distinct()
    )
    impact = affected.groupBy(*period_key).agg(
        expr("count(*) AS n_purchases"), expr("count_if(NOT any_success) AS n_lost")
    )

    z_score = "try_divide(expected - n_success, sqrt(variance))"
    outage_cols = (
        f"{z_score} AS z",
        f"({z_score} > {OUTAGE_Z_THRESHOLD}) IS NOT FALSE AS is_outage",
    )
    count_cols = "n_hours", "n", "n_success", "expected"
    return totals.join(impact, period_key).selectExpr(
        *period_key, "last_hour", *count_cols, *outage_cols, "n_purchases", "n_lost"
    )


def _find_degraded_hours(attempts: DataFrame) -> DataFrame:
    """Return each degraded hour with its statistics and the ``first_hour`` of its period.

    Attempts are aggregated first, so the windows only process one row per provider and hour.
    """
    hourly_stats = attempts.groupBy("psp", "hour").agg(
        expr("count(*) AS n"),
        expr("sum(success) AS n_success"),
        expr("sum(prob) AS expected"),
        expr("sum(prob * (1 - prob)) AS variance"),
    )
    provider_window = "OVER (PARTITION BY psp ORDER BY hour)"
    return (
        hourly_stats.selectExpr(
            "*", f"n_success < {WEAK_SHARE}D * expected - {NOISE} AS is_weak"
        )
        .selectExpr("*", f"lag(is_weak, 1, false) {provider_window} AS follows_weak")
        .selectExpr(
            "*", f"max(IF(follows_weak, NULL, hour)) {provider_window} AS first_hour"
        )
        .where("is_weak")
    )
