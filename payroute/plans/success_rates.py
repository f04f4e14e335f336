"""Jobs that report payment success rates by provider, segment and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from payroute.functions.statistics import round_half_even
from payroute.operators import rates
from payroute.operators.distributions import success_by_bin
from payroute.plans.inputs import read_valid_attempts
from payroute.runtime import cached, run_concurrently
from payroute.settings import DEFAULTS, Settings
from payroute.sources.outputs import OutputFolder

RATE_BINS = 20


def success_rate_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report volume and success rate by provider, country, card, 3-D Secure, hour, weekday and weekend.

    Writes ``rates``, plus ``rates_csv`` and ``interactions_csv`` with rates rounded to four decimal places.
    """
    out = OutputFolder.for_job(spark, "success_rate_report", out_dir)
    return write_rate_reports(out, read_valid_attempts(spark, data_dir))


def write_rate_reports(out: OutputFolder, attempts: DataFrame) -> DataFrame:
    def format_for_csv(report: DataFrame, *sort_columns: str) -> DataFrame:
        return report.withColumn(
            "rate", expr(f"CAST({round_half_even('rate', 4)} AS decimal(5, 4))")
        ).orderBy(*sort_columns)

    def write_rates() -> DataFrame:
        report = out.table(
            "rates", lambda: rates.compute_rates_by_dimension(aggregates)
        )
        out.sheet(
            "rates_csv", format_for_csv(report, "dimension", "rate_rank", "level")
        )
        return report

    def write_interactions() -> None:
        out.sheet(
            "interactions_csv",
            format_for_csv(
                rates.compute_provider_interactions(aggregates),
                "psp",
                "dimension",
                "level",
            ),
        )

    with cached(rates.aggregate_by_dimensions(attempts), fill=True) as aggregates:
        return run_concurrently(out.spark, write_rates, write_interactions)[0]


def success_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's success rate by 3-D Secure, by card and by country."""
    return rates.compute_provider_interactions(
        rates.aggregate_by_dimensions(read_valid_attempts(spark, data_dir))
    )


def success_pivot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot provider success rates by 3-D Secure, card and country."""
    return rates.pivot_provider_rates(read_valid_attempts(spark, data_dir), settings)


def success_by_amount_bin(
    spark: SparkSession, data_dir: str, bins: int = RATE_BINS
) -> DataFrame:
    """Compute the success rate per amount bin."""
    return success_by_bin(read_valid_attempts(spark, data_dir), "amount", bins)


def provider_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's mean amount and 3-D Secure share to check whether traffic is comparable."""
    return rates.summarize_provider_traffic(read_valid_attempts(spark, data_dir))
