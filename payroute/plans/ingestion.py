"""Jobs that ingest, validate, deduplicate and export payment attempts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit

from payroute.operators.ordering import add_row_numbers
from payroute.operators.quality import (
    deduplicate_payments,
    get_invalid_attempts,
    valid_attempts,
    run_quality_checks,
)
from payroute.plans.inputs import read_schedule
from payroute.runtime import run_concurrently
from payroute.sources.exports import parse_export_lines, read_export_files
from payroute.sources.outputs import OutputFolder
from payroute.sources.spreadsheet import read_csv_as_strings
from payroute.sources.tables import ATTEMPTS, EXPORT_LINES


def ingest_attempt_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    exports_dir: str | None = None,
) -> DataFrame:
    """Parse raw export lines into a typed table and quarantine malformed lines with a rejection reason.

    Reads the files in ``exports_dir`` if provided, otherwise the export lines table.
    Writes ``payment_attempts.parquet``, which downstream jobs can use as their attempt log, and ``quarantine``.
    Returns the union of both outputs.
    """
    out = OutputFolder.for_job(spark, "ingest_attempt_files", out_dir)
    lines = (
        read_export_files(spark, exports_dir)
        if exports_dir
        else EXPORT_LINES.read(spark, data_dir)
    )
    parsed = parse_export_lines(lines)
    attempts, quarantine = run_concurrently(
        spark,
        lambda: out.table(
            ATTEMPTS.file_name, parsed.where("status = 'ok'").drop("status", "raw_line")
        ),
        lambda: out.table(
            "quarantine",
            parsed.where("status != 'ok'").select("file_name", "status", "raw_line"),
        ),
    )
    combined = attempts.withColumn("status", lit("ok")).unionByName(
        quarantine, allowMissingColumns=True
    )
    return combined.selectExpr(*parsed.columns)


def validate_attempts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the log into ``clean`` and ``quarantine`` and return validation results per attempt ID.

    Raises ``RuntimeError`` if the output row counts do not sum to the input row count.
    """
    out = OutputFolder.for_job(spark, "validate_attempts", out_dir)
    raw_attempts = ATTEMPTS.read(spark, data_dir)
    n_clean, n_quarantined, n_logged, schedule = run_concurrently(
        spark,
        lambda: out.table("clean", valid_attempts(raw_attempts)).count(),
        lambda: out.table("quarantine", get_invalid_attempts(raw_attempts)).count(),
        raw_attempts.count,
        lambda: read_schedule(spark, data_dir),
    )
    if n_clean + n_quarantined != n_logged:
        raise RuntimeError(
            f"{n_clean} clean and {n_quarantined} quarantined rows do not add up to {n_logged}"
        )
    return run_quality_checks(raw_attempts, schedule.providers)


def dedup_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate payments, including duplicates logged under a different ID."""
    return deduplicate_payments(ATTEMPTS.read(spark, data_dir))


def time_ordered_attempts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign global row numbers by event time (nulls last), so late-arriving rows are ordered correctly.

    The sorted log is written to ``sorted_attempts``.
    """
    write_sorted = partial(
        OutputFolder.for_job(spark, "time_ordered_attempts", out_dir).table,
        "sorted_attempts",
    )
    return add_row_numbers(
        ATTEMPTS.read(spark, data_dir),
        [asc_nulls_last("tmsp"), "tx_id"],
        "row_index",
        store=write_sorted,
    )


def export_attempts_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the full log to ``attempts_csv`` as spreadsheet-compatible CSV and read it back as strings."""
    out = OutputFolder.for_job(spark, "export_attempts_csv", out_dir)
    out.sheet(ATTEMPTS.export_name, ATTEMPTS.read(spark, data_dir))
    return read_csv_as_strings(spark, out.path(ATTEMPTS.export_name), ATTEMPTS.columns)
