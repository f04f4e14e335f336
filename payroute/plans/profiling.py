"""Jobs that profile the attempt log: data quality, amount distributions and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payroute.operators import distributions, estimates, quality
from payroute.operators.features import with_static_features
from payroute.operators.purchases import summarize_retries
from payroute.operators.sessions import Sessions, sessionize
from payroute.plans.inputs import read_valid_attempts
from payroute.runtime import cached, run_concurrently
from payroute.settings import DEFAULTS, Settings
from payroute.sources.outputs import OutputFolder
from payroute.sources.tables import ATTEMPTS

HISTOGRAM_BINS = 50


def profile_attempt_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the data quality report and return its overview: size, time range, duplicates, errors and retries."""
    raw_attempts = ATTEMPTS.read(spark, data_dir)
    return write_profile(
        OutputFolder.for_job(spark, "profile_attempt_log", out_dir),
        raw_attempts,
        sessionize(raw_attempts, settings),
    )


def write_profile(
    out: OutputFolder, raw_attempts: DataFrame, sessions: Sessions
) -> DataFrame:
    def build_overview() -> DataFrame:
        retries = summarize_retries(sessions).selectExpr("struct(*)").scalar()
        return (
            quality.overview(raw_attempts)
            .withColumn("retries", retries)
            .select("*", "retries.*")
            .drop("retries")
        )

    def profile_columns() -> None:
        with cached(quality.count_value_patterns(raw_attempts)) as pattern_counts:
            out.table(
                "missing_values",
                lambda: quality.missing_values(raw_attempts, pattern_counts),
            )
            out.table(
                "value_frequencies", lambda: quality.value_frequencies(pattern_counts)
            )

    def profile_amounts() -> None:
        with cached(raw_attempts.groupBy("amount").count()) as amount_counts:
            out.table(
                "amount_quantiles",
                lambda: distributions.quantiles(
                    amount_counts, "amount", weight="count"
                ),
            )
            out.table(
                "amount_summary",
                lambda: distributions.numeric_summary(
                    amount_counts, "amount", weight="count"
                ),
            )

    return run_concurrently(
        out.spark,
        lambda: out.table("overview", build_overview),
        profile_columns,
        profile_amounts,
    )[0]


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column of the log."""
    return quality.missing_values(ATTEMPTS.read(spark, data_dir))


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for categorical columns to detect unexpected codes and spellings."""
    return quality.value_frequencies(
        ATTEMPTS.read(spark, data_dir).groupBy(*quality.CATEGORICAL_COLUMNS).count()
    )


def amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, median, mean and dispersion of all amounts."""
    return distributions.numeric_summary(ATTEMPTS.read(spark, data_dir), "amount")


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles of all amounts, from 5% to 95%."""
    return distributions.quantiles(ATTEMPTS.read(spark, data_dir), "amount")


def amount_histogram(
    spark: SparkSession, data_dir: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram of all amounts."""
    return distributions.histogram(ATTEMPTS.read(spark, data_dir), "amount", bins)


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the amounts of failed and successful attempts by quartiles, whiskers and outliers."""
    return distributions.box_stats(
        read_valid_attempts(spark, data_dir), "amount", "success"
    )


def correlation_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute pairwise correlations among the success label and the main static features."""
    features = with_static_features(read_valid_attempts(spark, data_dir), settings)
    return distributions.correlations(features, get_correlation_columns(settings))


def get_correlation_columns(settings: Settings) -> list[str]:
    columns = [
        "success",
        "amount",
        "secured_3d",
        "hour",
        "is_afternoon",
        "day_of_week",
        "is_weekend",
        "day_of_month",
    ]
    return [*columns, *settings.card_flags.values(), *settings.country_flags.values()]


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each provider's amount quantiles in one pass."""
    return estimates.approx_quantiles(read_valid_attempts(spark, data_dir))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall transaction key cardinality to assess how well the key identifies purchases."""
    return estimates.approx_distinct_key_counts(read_valid_attempts(spark, data_dir))


def heavy_transaction_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter transaction keys that merge different buyers' attempts into one session."""
    return estimates.find_heavy_hitters(read_valid_attempts(spark, data_dir))
