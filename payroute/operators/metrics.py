"""Model evaluation metrics for any number of groups: exact AUC, Brier score and calibration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from payroute.functions.statistics import round_half_even
from payroute.operators.ordering import log_scale_bucket, add_running_totals
from payroute.operators.rates import count_outcomes

# Round so that mean leaf probabilities that differ only by floating-point error are treated as ties.
PROBABILITY_DECIMALS = 9


def count_outcomes_by_score(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count attempt outcomes per group and ``score``, which is ``prob`` rounded to remove floating-point error."""
    return count_outcomes(
        scored, *by, expr(f"{round_half_even('prob', PROBABILITY_DECIMALS)} AS score")
    )


def compute_score_metrics(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``n_success``, ``avg_score``, ``brier`` and ``auc`` per group.

    ``counts`` must have one row of outcome counts per group and ``score``. AUC is the exact probability that
    a success scores above a failure, with ties counted as one half. It is null unless both outcomes occur.
    """
    with_failures = counts.selectExpr("*", "n - n_success AS failures")
    ranked = add_running_totals(
        with_failures, by, "score", log_scale_bucket("score"), ["failures"]
    )
    u_statistic = "sum(n_success * (failures_below + failures / 2))"
    return ranked.groupBy(*by).agg(
        expr("sum(n) AS n"),
        expr("sum(n_success) AS n_success"),
        expr("try_divide(sum(n * score), sum(n)) AS avg_score"),
        expr(
            "try_divide(sum(n_success * (1 - score) * (1 - score) + failures * score * score), sum(n)) AS brier"
        ),
        expr(
            f"try_divide({u_statistic}, double(sum(n_success)) * sum(failures)) AS auc"
        ),
    )


def compute_model_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the AUC and Brier score of ``prob`` per group. Both are null unless the group has both outcomes."""
    metrics = compute_score_metrics(count_outcomes_by_score(scored, by), by)
    return metrics.selectExpr(
        *by, "n", "n_success", "auc", "IF(auc IS NULL, NULL, brier) AS brier"
    )


def compute_daily_metrics(scored: DataFrame) -> DataFrame:
    """Compute observed and predicted success rates, Brier score and AUC per provider and day."""
    by = ["psp", "attempt_date"]
    metrics = compute_score_metrics(
        count_outcomes_by_score(
            scored.selectExpr("*", "date(tmsp) AS attempt_date"), by
        ),
        by,
    )
    return metrics.selectExpr(
        *by,
        "n",
        "n_success / n AS success_rate",
        "avg_score AS avg_prob",
        "brier",
        "auc",
    )


def reliability(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Compute each provider's calibration curve: predicted and observed success rates per equal-width score bin."""
    rounded = scored.selectExpr(
        "psp", "success", f"{round_half_even('prob', PROBABILITY_DECIMALS)} AS score"
    )
    return rounded.groupBy(
        "psp", expr(f"int(least(floor({bins} * score), {bins - 1})) AS bin")
    ).agg(
        expr("count(*) AS n"),
        expr("sum(success) AS n_success"),
        # Clamp the mean, since rounding error from summing equal values can push it outside the bin.
        expr("greatest(min(score), least(max(score), avg(score))) AS avg_prob"),
        expr("avg(success) AS success_rate"),
    )
