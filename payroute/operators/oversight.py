"""Monitoring for a deployed model: feature drift detection and off-policy evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from payroute.functions.literals import sql_double
from payroute.operators.distributions import value_counts
from payroute.operators.ordering import log_scale_bucket, add_running_totals
from payroute.operators.routing import Router, recommend
from payroute.runtime import create_small_dataframe
from payroute.settings import DEFAULTS, Settings

# Pseudocount added to every bin, so the logarithm stays finite when a bin is empty in one dataset.
SMOOTHING = 0.5


def compute_feature_drift(
    baseline: DataFrame, current: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each static feature's population stability index (PSI), with both datasets' counts and shares per bin.

    Amounts are binned by the baseline deciles, all other features by value. Returns no rows if either input is empty.
    """
    ranked = add_running_totals(
        value_counts(baseline, "amount"), [], "value", log_scale_bucket("value"), ["n"]
    )
    decile_exprs = (
        f"min(IF(10 * (n_below + n) >= {index} * n_total, value, NULL))"
        for index in range(1, 10)
    )
    deciles = [
        decile
        for decile in ranked.selectExpr(*decile_exprs).first()
        if decile is not None
    ]
    amount_bin = expr(
        " + ".join(["0", *(f"int(amount > {decile:f})" for decile in deciles)])
    )

    features = settings.static_features
    combined = baseline.selectExpr(*features, "false AS is_new").union(
        current.selectExpr(*features, "true AS is_new")
    )
    # Features have low cardinality, so aggregating before the unpivot avoids a row explosion.
    combination_counts = (
        combined.withColumn("amount", amount_bin).groupBy("is_new", *features).count()
    )
    bin_counts = (
        combination_counts.unpivot(["is_new", "count"], features, "feature", "bin")
        .groupBy("feature", "bin")
        .agg(
            expr("sum(IF(is_new, 0, count)) AS n_logged"),
            expr("sum(IF(is_new, count, 0)) AS n_new"),
        )
    )
    feature_window = "OVER (PARTITION BY feature)"
    smoothed = {
        dataset: f"(n_{dataset} + {sql_double(SMOOTHING)})"
        for dataset in ("logged", "new")
    }
    shares = (
        f"{count} / sum({count}) {feature_window} AS {dataset}_share"
        for dataset, count in smoothed.items()
    )
    with_shares = bin_counts.selectExpr(
        "*",
        *shares,
        f"least(max(n_logged) {feature_window}, max(n_new) {feature_window}) AS fewest",
    )
    psi = f"sum((new_share - logged_share) * ln(new_share / logged_share)) {feature_window} AS psi"
    return with_shares.where("fewest > 0").drop("fewest").selectExpr("*", psi)


def estimate_doubly_robust_gain(features: DataFrame, router: Router) -> DataFrame:
    """Estimate the gain in success rate and profit from the router's first choice of provider.

    Uses the doubly robust estimator (Dudik et al., 2011). Where the logged provider matches the recommendation,
    the model's residual is known. It is weighted by that provider's inverse propensity within the country,
    card and 3-D Secure segment, and added to the model's prediction.
    """
    first_attempts = recommend(
        features.where(
            (col("attempt_number") == 1) & col("psp").isin(router.candidates)
        ),
        router,
    )
    revenue = sql_double(router.settings.revenue_per_success)
    observed = {
        "success": "double(success)",
        "profit": f"success * {revenue} - {router.schedule.total()}",
    }
    predicted = {"success": "prob", "profit": "exp_revenue - exp_cost"}

    # All attempts in a stratum have the same weight, so their moments suffice and the log is scanned once.
    moments = ", ".join(
        f"struct('{metric}' AS metric, avg({y}) AS y, avg({y_pred}) AS m, var_pop({y_pred} - ({y})) AS error_variance)"
        for (metric, y), y_pred in zip(
            observed.items(), predicted.values(), strict=True
        )
    )
    strata = first_attempts.groupBy(
        "country", "card", "secured_3d", "psp", expr("psp = rec_psp AS matched")
    ).agg(expr("count(*) AS size"), expr(f"array({moments}) AS moments"))
    segment_window = "PARTITION BY country, card, secured_3d"
    weight = f"IF(matched, sum(size) OVER ({segment_window}) / sum(size) OVER ({segment_window}, psp), 0D) AS w"
    weighted = strata.selectExpr("*", weight).selectExpr("*", "inline(moments)")
    totals = (
        weighted.selectExpr("*", "(1 - w) * (m - y) AS cell_gain")
        .groupBy("metric")
        .agg(
            expr("sum(size) AS n"),
            expr("sum(IF(matched, size, 0)) AS n_matched"),
            expr("sum(size * y) / sum(size) AS logged"),
            expr("sum(size * m) / sum(size) AS model_only"),
            expr("try_divide(sum(size * w * y), sum(size * w)) AS reweighted"),
            expr("sum(size * (y + cell_gain)) / sum(size) AS corrected"),
            expr("sum(size * cell_gain) / sum(size) AS gain"),
            expr(
                "sum(size * (pow(1 - w, 2) * error_variance + pow(cell_gain, 2))) / sum(size) AS mean_square"
            ),
        )
    )
    standard_error = (
        "sqrt(try_divide(greatest(mean_square - gain * gain, 0D), n - 1)) AS gain_se"
    )
    metrics = create_small_dataframe(
        features.sparkSession, [(metric,) for metric in observed], "metric string"
    )
    estimates = metrics.join(
        totals.selectExpr("*", standard_error).drop("mean_square"), "metric", "left"
    )
    return estimates.fillna(0, ["n", "n_matched"])
