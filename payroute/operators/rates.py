"""Success rates of valid attempts by provider, payment type and time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payroute.functions.clock import calendar_fields, weekday_name
from payroute.functions.literals import sql_text
from payroute.settings import DEFAULTS, Settings

RATE_EXPR = "n_success / n AS rate"


def count_outcomes(attempts: DataFrame, *by: Column | str) -> DataFrame:
    """Count attempts (``n``) and successes (``n_success``) per group."""
    return attempts.groupBy(*by).agg(
        F.expr("count(*) AS n"), F.expr("sum(success) AS n_success")
    )


def roll_up_counts(counts: DataFrame, *by: Column | str) -> DataFrame:
    """Roll up outcome counts to a coarser grain."""
    return counts.groupBy(*by).agg(
        F.expr("sum(n) AS n"), F.expr("sum(n_success) AS n_success")
    )


def success_rates(attempts: DataFrame, *by: Column | str) -> DataFrame:
    return count_outcomes(attempts, *by).selectExpr("*", RATE_EXPR)


def aggregate_by_dimensions(attempts: DataFrame) -> DataFrame:
    """Count outcomes for every combination of the reporting dimensions.

    All rate reports roll up from this small aggregate, so the log is scanned once and its rows are never exploded.
    """
    time_cols = (
        F.expr(f"{calendar_fields('tmsp')[name]} AS {name}")
        for name in ("hour", "day_of_week", "is_weekend")
    )
    return count_outcomes(attempts, "psp", "country", "card", "secured_3d", *time_cols)


def _compute_rates_by_level(
    counts: DataFrame, dimensions: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    stack_args = ", ".join(
        f"'{dimension}', string({expr})" for dimension, expr in dimensions.items()
    )
    stacked = counts.selectExpr(
        *by,
        "n",
        "n_success",
        f"stack({len(dimensions)}, {stack_args}) AS (dimension, level)",
    )
    return roll_up_counts(stacked, *by, "dimension", "level").selectExpr("*", RATE_EXPR)


def compute_rates_by_dimension(counts: DataFrame) -> DataFrame:
    """Compute volume, success rate and rate rank per dimension level from ``aggregate_by_dimensions`` output."""
    dimensions = {
        name: name
        for name in ("psp", "country", "card", "secured_3d", "hour", "is_weekend")
    }
    rates = _compute_rates_by_level(
        counts, dimensions | {"day_of_week": weekday_name("day_of_week")}
    )
    return rates.selectExpr(
        "*", "rank() OVER (PARTITION BY dimension ORDER BY rate DESC) AS rate_rank"
    )


def compute_provider_interactions(counts: DataFrame) -> DataFrame:
    """Compute each provider's success rate by 3-D Secure, by card and by country."""
    return _compute_rates_by_level(
        counts, {name: name for name in ("secured_3d", "card", "country")}, ["psp"]
    )


def pivot_provider_rates(
    attempts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot success rates to one row per provider and one column per known level, null if it has no attempts."""
    filters = {"unsecured": "secured_3d = 0", "secured": "secured_3d = 1"}
    for column, flags in (
        ("card", settings.card_flags),
        ("country", settings.country_flags),
    ):
        filters |= {
            flags[level].partition("_")[2]: f"{column} = {sql_text(level)}"
            for level in sorted(flags)
        }
    return attempts.groupBy("psp").agg(
        *(
            F.expr(f"avg(success) FILTER (WHERE {condition}) AS rate_{name}")
            for name, condition in filters.items()
        )
    )


def summarize_provider_traffic(attempts: DataFrame) -> DataFrame:
    """Compute the mean amount and 3-D Secure share per provider, and rank each in descending order."""
    # Sum in whole cents and divide once so that equal means give identical doubles and rank as ties.
    means = attempts.groupBy("psp").agg(
        F.expr("count(*) AS n"),
        F.expr("double(sum(amount) * 100) / (100 * count(*)) AS avg_amount"),
        F.expr("sum(secured_3d) / count(*) AS secured_share"),
    )
    # Unpartitioned windows are safe here because there is only one row per provider.
    ranks = {"amount_rank": "avg_amount", "secured_rank": "secured_share"}
    return means.selectExpr(
        "*",
        *(
            f"rank() OVER (ORDER BY {metric} DESC) AS {name}"
            for name, metric in ranks.items()
        ),
    )
