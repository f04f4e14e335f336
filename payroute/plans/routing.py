"""Jobs that compute attempt fees and recommend providers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from payroute.operators import routing
from payroute.operators.economics import price_attempts
from payroute.operators.features import (
    ATTEMPT_KEY,
    feature_table,
    parse_requests,
    get_valid_requests,
)
from payroute.plans.inputs import (
    read_router,
    read_schedule,
    read_sessions_and_router,
    read_valid_attempts,
)
from payroute.runtime import run_concurrently
from payroute.settings import DEFAULTS, Settings
from payroute.sources.outputs import OutputFolder
from payroute.sources.tables import REQUESTS


def attach_fees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add the fee to each valid attempt. Providers without fees are reported as errors in ``unknown_providers``."""
    out = OutputFolder.for_job(spark, "attach_fees", out_dir)
    priced = price_attempts(
        read_valid_attempts(spark, data_dir), read_schedule(spark, data_dir)
    )
    unknown_providers = (
        priced.where("fee IS NULL").groupBy("psp").agg(expr("count(*) AS n_attempts"))
    )
    message = "providers without fees: {n}, with {attempts} attempts"
    out.problems(
        "unknown_providers",
        unknown_providers,
        message,
        logging.ERROR,
        attempts="sum(n_attempts)",
    )
    return priced.selectExpr("tx_id", "psp", "success", "status", "fee")


def route_checkout_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recommend the provider with the highest expected business value for each checkout request.

    Writes ``decisions`` and sends invalid requests to ``quarantine`` with a rejection reason.
    """
    out = OutputFolder.for_job(spark, "route_checkout_requests", out_dir)
    requests = REQUESTS.read(spark, data_dir)
    router = read_router(spark, data_dir, settings)
    rejected = (
        parse_requests(requests, settings)
        .where("fault IS NOT NULL")
        .selectExpr(*REQUESTS.columns, "fault")
    )
    decisions, _ = run_concurrently(
        spark,
        lambda: out.table(
            "decisions", routing.route_requests(requests.distinct(), router)
        ),
        lambda: out.table("quarantine", rejected.distinct()),
    )
    return decisions


def score_providers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all providers for each valid request, with success probability and expected cost, revenue and value."""
    requests = get_valid_requests(REQUESTS.read(spark, data_dir), settings)
    return routing.rank_providers(requests, read_router(spark, data_dir, settings))


def recommend_for_attempts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the provider the model would have recommended at the time of each logged attempt."""
    sessions, router = read_sessions_and_router(spark, data_dir, settings)
    recommendations = routing.recommend(feature_table(sessions, settings), router)
    return recommendations.selectExpr(*ATTEMPT_KEY, "psp", "rec_psp", "prob", "bv")


def routing_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cross-tabulate logged and recommended providers, with the difference in expected value."""
    sessions, router = read_sessions_and_router(spark, data_dir, settings)
    return routing.compute_routing_agreement(feature_table(sessions, settings), router)
