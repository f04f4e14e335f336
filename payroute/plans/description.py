"""Build the routing study's descriptive tables from a single sessionized copy of the log."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from payroute.operators import distributions, purchases
from payroute.operators.sampling import summarize_splits
from payroute.operators.sessions import Sessions
from payroute.plans.profiling import HISTOGRAM_BINS, get_correlation_columns
from payroute.plans.sampling import session_count_aggregates
from payroute.plans.success_rates import RATE_BINS
from payroute.plans.training import split_features
from payroute.runtime import run_concurrently
from payroute.settings import DEFAULTS, Settings
from payroute.sources.outputs import OutputFolder
from payroute.sources.tables import ATTEMPTS

# Key columns of each report.
REPORT_KEYS = {
    "correlation_matrix": ["column_a", "column_b"],
    "amount_histogram": ["bin"],
    "success_by_amount_bin": ["bin"],
    "amount_box_stats": ["success"],
    "session_length_distribution": ["n_attempts"],
    "success_by_attempt_number": ["attempt_number"],
    "provider_switch_rate": ["switched"],
    "split_summary": ["split"],
}


def study_descriptive_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write tables of correlations, amount bins, box plot statistics, retry behaviour and split balance.

    Returns their metrics in one long-format table, except those that depend on the split assignment.
    """
    out = OutputFolder.for_job(spark, "study_descriptive_tables", out_dir)
    log = ATTEMPTS.read(spark, data_dir)
    reports = write_descriptive_tables(
        out, log, split_features(out, log, settings), settings
    )
    reports["split_summary"] = reports["split_summary"].drop(
        "n_attempts", "attempt_rate"
    )
    return reduce(
        DataFrame.union,
        (_unpivot_report(name, report) for name, report in reports.items()),
    )


def write_descriptive_tables(
    out: OutputFolder, log: DataFrame, attempts: DataFrame, settings: Settings
) -> dict[str, DataFrame]:
    """Write the reports for ``log`` and return them by name. ``attempts`` is the log's ``split_features`` output."""
    sessions = Sessions.of(attempts)
    report_builders = {
        "correlation_matrix": lambda: distributions.correlations(
            attempts, get_correlation_columns(settings)
        ),
        "amount_histogram": lambda: distributions.histogram(
            log, "amount", HISTOGRAM_BINS
        ),
        "success_by_amount_bin": lambda: distributions.success_by_bin(
            attempts, "amount", RATE_BINS
        ),
        "amount_box_stats": lambda: distributions.box_stats(
            attempts, "amount", "success"
        ),
        "session_length_distribution": lambda: purchases.count_sessions_by_length(
            sessions
        ),
        "success_by_attempt_number": lambda: purchases.compute_success_by_attempt_number(
            sessions
        ),
        "provider_switch_rate": lambda: purchases.compute_switch_rate(sessions),
        "split_summary": lambda: summarize_splits(
            sessions.summarize(*session_count_aggregates(), by=["split"])
        ),
    }
    tables = run_concurrently(
        out.spark, *(partial(out.table, *entry) for entry in report_builders.items())
    )
    return dict(zip(report_builders, tables, strict=True))


def _unpivot_report(name: str, report: DataFrame) -> DataFrame:
    key_columns = REPORT_KEYS[name]
    item = concat_ws(
        "|", *(col(column).cast("string") for column in key_columns)
    ).alias("item")
    measures = (
        col(column).cast("double")
        for column in report.columns
        if column not in key_columns
    )
    wide_df = report.select(lit(name).alias("report"), item, *measures)
    return wide_df.unpivot(["report", "item"], None, "measure", "value")
