"""Single-pass approximations with known error, for logs where the exact reports are too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from payroute.functions.statistics import round_half_even
from payroute.operators.distributions import REPORTED_PERCENTS
from payroute.operators.metrics import PROBABILITY_DECIMALS, compute_score_metrics
from payroute.operators.sessions import transaction_key
from payroute.runtime import staged

# 2 ** 14 registers give a standard error below 1%.
DISTINCT_SKETCH_BITS = 14

# Score bins per unit interval, tried in order. The finest resolution has one bin per rounded probability.
AUC_RESOLUTIONS = (10**6, 10**PROBABILITY_DECIMALS)


def approx_quantiles(
    attempts: DataFrame,
    percents: Sequence[int] = REPORTED_PERCENTS,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate amount quantiles per provider as observed amounts with relative rank error at most ``rank_error``."""
    fractions = ", ".join(f"{percent / 100}D" for percent in percents)
    quantile_expr = f"percentile_approx(bigint(amount * 100), array({fractions}), {round(1 / rank_error)}) AS cents"
    per_provider = attempts.groupBy("psp").agg(
        expr("count(*) AS n"), expr(quantile_expr)
    )
    return per_provider.selectExpr(
        "psp", "n", "posexplode(cents) AS (place, cent)"
    ).selectExpr(
        "psp",
        f"array({', '.join(map(str, percents))})[place] AS pct",
        "n",
        "CAST(cent * 0.01 AS decimal(12,2)) AS value",
    )


def approx_distinct_key_counts(attempts: DataFrame) -> DataFrame:
    """Estimate distinct transaction keys per day, and for 'all' by merging the daily HyperLogLog sketches."""
    daily_sketches = attempts.groupBy(expr("date(tmsp) AS day")).agg(
        expr("count(*) AS n"),
        expr(
            f"hll_sketch_agg(xxhash64(amount, country, card), {DISTINCT_SKETCH_BITS}) AS keys"
        ),
    )
    overall = daily_sketches.selectExpr(
        "'all' AS period", "zeroifnull(sum(n)) AS n", "hll_union_agg(keys) AS keys"
    )
    periods = daily_sketches.selectExpr(
        "string(day) AS period", "n", "keys"
    ).unionByName(overall)
    return periods.selectExpr("period", "n", "hll_sketch_estimate(keys) AS n_keys")


def find_heavy_hitters(attempts: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the transaction keys that account for at least ``min_share`` of all attempts.

    Partial aggregation before the shuffle makes exact counts as cheap as a sketch here.
    """
    counts = attempts.groupBy(transaction_key().alias("transaction_key")).agg(
        expr("count(*) AS n_estimate")
    )
    with_total = counts.withColumn(
        "n_total", counts.selectExpr("sum(n_estimate)").scalar()
    )
    return with_total.where(f"n_estimate >= {min_share:.12f} * n_total")


def binned_auc(scored: DataFrame, max_error: float = 0.001) -> DataFrame:
    """Approximate the AUC of ``prob`` per provider and for 'all', using fixed-width score bins.

    Only success/failure pairs with different scores in the same bin can be miscounted, each by one
    half. This bounds the error, and the resolution is increased until the bound is within ``max_error``.
    """
    attempts = scored.selectExpr(
        "psp", "success", f"{round_half_even('prob', PROBABILITY_DECIMALS)} AS prob"
    )
    for resolution in AUC_RESOLUTIONS:
        bins = staged(_aggregate_score_bins(attempts, resolution))
        ambiguous_pairs = "sum(IF(mixed, double(n_success) * (n - n_success), 0))"
        total_pairs = "double(sum(n_success)) * sum(n - n_success)"
        error_check = bins.groupBy("scope").agg(
            expr(f"{ambiguous_pairs} / 2 > {max_error} * {total_pairs} AS too_coarse")
        )
        if error_check.where("too_coarse").isEmpty():
            break
    empty_bin = bins.sparkSession.sql(
        "SELECT 'all' AS scope, 0D AS score, 0L AS n, 0L AS n_success"
    )
    counts = bins.drop("mixed").unionByName(empty_bin)
    return compute_score_metrics(counts, ["scope"]).select(
        "scope", "n", "n_success", "auc"
    )


def _aggregate_score_bins(attempts: DataFrame, resolution: int) -> DataFrame:
    per_provider = attempts.groupBy(
        "psp", expr(f"rint(prob * {resolution}) / {resolution} AS score")
    ).agg(
        expr("count(*) AS n"),
        expr("sum(success) AS n_success"),
        expr("min(prob) AS lo"),
        expr("max(prob) AS hi"),
    )
    with_scope = per_provider.selectExpr(
        "*", "explode(array(concat('psp:', psp), 'all')) AS scope"
    )
    return with_scope.groupBy("scope", "score").agg(
        expr("sum(n) AS n"),
        expr("sum(n_success) AS n_success"),
        expr("min(lo) < max(hi) AS mixed"),
    )
