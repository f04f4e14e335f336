"""Data quality checks for the attempt log: validity, duplicates, missing values and value frequencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    concat_ws,
    count,
    expr,
    inline,
    isnan,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from payroute.sources.tables import ATTEMPTS, PAYMENT_COLUMNS

FLAG_COLUMNS = ("success", "secured_3d")
CATEGORICAL_COLUMNS = ("country", "psp", "card", *FLAG_COLUMNS)

# Columns must be non-null and flags must be 0 or 1. Unknown categories and unusual amounts are still valid.
_VALIDATION_RULES = {
    name: f"{name} IS NOT NULL"
    + (f" AND {name} IN (0, 1)" if name in FLAG_COLUMNS else "")
    for name in PAYMENT_COLUMNS
}


def is_valid() -> Column:
    """Return a non-null boolean column that is true if an attempt has no nulls and both flags are 0 or 1."""
    return expr(" AND ".join(_VALIDATION_RULES.values()))


def bad_columns() -> Column:
    """Return the comma-separated names of the columns that fail validation."""
    return concat_ws(
        ",",
        *(
            expr(f"IF({rule}, NULL, '{name}')")
            for name, rule in _VALIDATION_RULES.items()
        ),
    )


def valid_attempts(attempts: DataFrame) -> DataFrame:
    return attempts.where(is_valid())


def get_invalid_attempts(attempts: DataFrame) -> DataFrame:
    """Return the rows to quarantine, with their failing columns listed in ``bad_columns``."""
    return attempts.where(~is_valid()).withColumn("bad_columns", bad_columns())


def run_quality_checks(attempts: DataFrame, providers: Sequence[str]) -> DataFrame:
    """Return the row count, validation result and known-provider flag for each ``tx_id``."""
    is_known_psp = coalesce(F.col("psp").isin(list(providers)), lit(False))
    counts = attempts.groupBy(
        "tx_id", bad_columns().alias("bad_columns"), is_known_psp.alias("known_psp")
    ).count()
    return counts.selectExpr(
        "tx_id",
        "count AS n_copies",
        "bad_columns = '' AS is_valid",
        "bad_columns",
        "known_psp",
    )


def deduplicate_payments(attempts: DataFrame) -> DataFrame:
    """Deduplicate on the payment columns, keeping the lowest ``tx_id`` and counting rows and distinct IDs."""
    id_counts = attempts.groupBy(*ATTEMPTS.columns).count()
    payments = id_counts.groupBy(*PAYMENT_COLUMNS).agg(
        F.min("tx_id").alias("tx_id"),
        F.sum("count").alias("n_copies"),
        count("*").alias("n_ids"),
    )
    return payments.select(*ATTEMPTS.columns, "n_copies", "n_ids")


def overview(attempts: DataFrame) -> DataFrame:
    """Return a one-row summary of the log's size, time range, and duplicate and invalid row counts."""
    return deduplicate_payments(attempts).agg(
        expr("zeroifnull(sum(n_copies)) AS n_rows"),
        lit(len(attempts.columns)).alias("n_cols"),
        F.min("tmsp").alias("first_ts"),
        F.max("tmsp").alias("last_ts"),
        expr("extract(DAY FROM max(tmsp) - min(tmsp)) AS days"),
        expr("zeroifnull(sum(n_copies - n_ids)) AS n_duplicates"),
        expr("zeroifnull(sum(n_copies - 1)) AS n_repeated_payments"),
        zeroifnull(F.sum(when(~is_valid(), F.col("n_copies")))).alias("n_invalid"),
    )


def fingerprint(df: DataFrame) -> str:
    """Return an order-independent checksum. Row hashes are summed because XOR would cancel out duplicates."""
    # xxhash64 skips nulls, so hash the null flags too to capture their positions.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(28,0)")
    return "{} rows, hash sum {}".format(*df.agg(count("*"), F.sum(row_hash)).first())


def count_value_patterns(
    df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Count rows by ``columns`` and ``missing``, a struct with a missing-value flag for every column of ``df``."""
    return df.groupBy(*columns, _missing_value_flags(df)).count()


def _missing_value_flags(df: DataFrame) -> Column:
    def is_missing(name: str, dtype: str) -> Column:
        return (
            isnull(name) | isnan(name) if dtype in ("float", "double") else isnull(name)
        ).alias(name)

    return struct(*(is_missing(*column) for column in df.dtypes)).alias("missing")


def missing_values(df: DataFrame, patterns: DataFrame | None = None) -> DataFrame:
    """Return each column's data type and its count and percentage of missing values. NaN counts as missing.

    Pass the output of ``count_value_patterns`` as ``patterns`` to avoid scanning ``df`` again.
    """

    def column_stats(name: str, dtype: str) -> Column:
        n_missing = zeroifnull(F.sum(when(F.col("missing")[name], F.col("count"))))
        return struct(
            lit(name).alias("column_name"),
            lit(dtype).alias("dtype"),
            n_missing.alias("n_missing"),
        )

    if patterns is None:
        patterns = df.select(_missing_value_flags(df), lit(1).alias("count"))
    stats = patterns.agg(
        F.sum("count").alias("n"),
        array(*(column_stats(*col) for col in df.dtypes)).alias("reports"),
    )
    return stats.select("n", inline("reports")).selectExpr(
        "column_name",
        "dtype",
        "n_missing",
        "rint(try_divide(10000 * n_missing, n)) / 100 AS pct_missing",
    )


def value_frequencies(
    patterns: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Return the frequency of each non-null value and the distinct count for each of ``columns``.

    ``patterns`` must contain those columns and a row ``count``, as returned by ``count_value_patterns``.
    """
    as_strings = patterns.select(
        "count", *(F.col(name).cast("string") for name in columns)
    )
    unpivoted = as_strings.unpivot(
        "count", list(columns), "column_name", "value"
    ).where("value IS NOT NULL")
    counts = unpivoted.groupBy("column_name", "value").agg(F.sum("count").alias("n"))
    # One row per column, so safe to broadcast. Using count(n) lets both join sides share one scan and shuffle.
    distinct_counts = counts.groupBy("column_name").agg(count("n").alias("n_distinct"))
    return counts.join(broadcast(distinct_counts), "column_name")
