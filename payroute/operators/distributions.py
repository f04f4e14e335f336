"""Exact quantiles, box plot statistics, equal-width bins and correlations.

Spark's exact ``percentile`` collects all distinct values of a group in one task. Here the values are
counted first and ranked with ``add_running_totals``, so each task only holds a narrow value range.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import IntegralType

from payroute.functions.literals import sql_array, sql_texts
from payroute.operators.ordering import log_scale_bucket, add_running_totals
from payroute.operators.rates import success_rates
from payroute.runtime import create_small_dataframe

REPORTED_PERCENTS = (5, 10, 25, 50, 75, 90, 95)

WHISKER_IQR_MULTIPLIER = Decimal("1.5")

_BIN_DDL = "bin int, lo double, hi double"


def value_counts(
    df: DataFrame, column: str, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Return the row count ``n``, weighted by ``weight``, per group and non-null ``value`` of expression ``column``."""
    values = df.selectExpr(*by, f"{column} AS value", f"{weight} AS n").where(
        "value IS NOT NULL"
    )
    return values.groupBy(*by, "value").agg(expr("sum(n) AS n"))


def _quantile(percent: int) -> Column:
    """Build an aggregate over ranked value counts that interpolates linearly at position (n - 1) * percent / 100."""
    scaled_position = f"(n_total - 1) * {percent}"
    lower = f"max(IF(n_below <= {scaled_position} div 100, value, NULL))"
    upper = f"max(IF(n_below <= {scaled_position} div 100 + 1, value, NULL))"
    return expr(
        f"{lower} + ({upper} - {lower}) * int(max({scaled_position} % 100)) * 0.01 AS p{percent}"
    )


def quantile_columns(
    counts: DataFrame, percents: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``value_counts`` output to one row per group with ``p<percent>`` columns. Decimals stay exact."""
    ranked = add_running_totals(counts, by, "value", log_scale_bucket("value"), ["n"])
    return ranked.groupBy(*by).agg(*map(_quantile, percents))


def quantiles(
    df: DataFrame,
    column: str,
    percents: Sequence[int] = REPORTED_PERCENTS,
    weight: str = "1",
) -> DataFrame:
    """Return one row per ``pct`` with the exact quantile of ``column``, or null if it has no values."""
    stack_args = ", ".join(f"{percent}, double(p{percent})" for percent in percents)
    wide_df = quantile_columns(value_counts(df, column, weight=weight), percents)
    return wide_df.selectExpr(f"stack({len(percents)}, {stack_args}) AS (pct, value)")


def numeric_summary(df: DataFrame, column: str, weight: str = "1") -> DataFrame:
    """Return one row with the count, min, max, exact median, mean and sample standard deviation of ``column``."""
    counts = value_counts(df, column, weight=weight)
    median = quantile_columns(counts, [50]).scalar().cast("double")
    # Center the values on the median to avoid catastrophic cancellation in the variance.
    sum_of_squares = "greatest(sum(n * off * off) - pow(sum(n * off), 2) / sum(n), 0D)"
    moments = counts.withColumn("off", col("value") - median).selectExpr(
        "zeroifnull(sum(n)) AS n",
        f"min(value) AS min_{column}",
        f"max(value) AS max_{column}",
        f"double(sum(n * value)) / sum(n) AS mean_{column}",
        f"sqrt(try_divide({sum_of_squares}, sum(n) - 1)) AS std_{column}",
    )
    return moments.select(
        *moments.columns[:3], median.alias(f"median_{column}"), *moments.columns[3:]
    )


def box_stats(df: DataFrame, column: str, by: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count of ``column`` for each non-null value of ``by``."""
    counts = value_counts(df.where(f"{by} IS NOT NULL"), column, [by])
    quartiles = quantile_columns(counts, [25, 50, 75], [by]).selectExpr(
        "*",
        f"p25 - {WHISKER_IQR_MULTIPLIER} * (p75 - p25) AS low_fence",
        f"p75 + {WHISKER_IQR_MULTIPLIER} * (p75 - p25) AS high_fence",
    )
    return (
        counts.join(quartiles, by)
        .groupBy(by)
        .agg(
            expr("sum(n) AS n"),
            expr("double(max(p25)) AS q1"),
            expr(f"double(max(p50)) AS median_{column}"),
            expr("double(max(p75)) AS q3"),
            expr(
                "double(min(least(value, p25)) FILTER (WHERE value >= low_fence)) AS whisker_lo"
            ),
            expr(
                "double(max(greatest(value, p75)) FILTER (WHERE value <= high_fence)) AS whisker_hi"
            ),
            expr(
                "sum(IF(value < low_fence OR value > high_fence, n, 0)) AS n_outliers"
            ),
        )
    )


def _value_range(df: DataFrame, column: str) -> tuple[Decimal, Decimal] | None:
    low, high = df.selectExpr(f"min({column})", f"max({column})").first()
    return None if low is None else (Decimal(low), Decimal(high))


def _equal_width_bins(
    df: DataFrame, low: Decimal, high: Decimal, bins: int, padding: Decimal = Decimal(0)
) -> DataFrame:
    edges = [low + (high - low) * index / bins for index in range(bins + 1)]
    edges[0] -= padding
    rows = [
        (index, float(edges[index]), float(edges[index + 1])) for index in range(bins)
    ]
    return create_small_dataframe(df.sparkSession, rows, _BIN_DDL)


def histogram(df: DataFrame, column: str, bins: int, weight: str = "1") -> DataFrame:
    """Compute an equal-width histogram of a decimal or integer column, including empty bins.

    Bins are left-closed, and the last bin also includes its upper edge. Edges are compared exactly.
    """
    value_range = _value_range(df, column)
    if value_range is None:
        return create_small_dataframe(df.sparkSession, [], f"{_BIN_DDL}, n bigint")
    low, high = value_range
    if low == high:
        low = low - Decimal("0.5")
        high = high + Decimal("0.5")
    bin_index = expr(
        f"int(least(({column} - ({low:f})) * {bins} div {high - low:f}, {bins - 1})) AS bin"
    )
    counts = (
        df.where(f"{column} IS NOT NULL")
        .groupBy(bin_index)
        .agg(expr(f"sum({weight}) AS n"))
    )
    return (
        _equal_width_bins(df, low, high, bins)
        .join(counts, "bin", "left")
        .fillna(0, ["n"])
    )


def success_by_bin(attempts: DataFrame, column: str, bins: int) -> DataFrame:
    """Compute the success rate per equal-width bin of a decimal or integer column, including empty bins.

    Bins are right-closed. The first bin's lower edge is extended by 0.1% of the range to include the minimum.
    """
    value_range = _value_range(attempts, column)
    if value_range is None:
        return create_small_dataframe(
            attempts.sparkSession, [], f"{_BIN_DDL}, mid double, n bigint, rate double"
        )
    low, high = value_range
    padding = (high - low) / 1000
    if low == high:
        half_width = (abs(low) or Decimal(1)) / 1000
        low, high = low - half_width, high + half_width
    bin_index = expr(
        f"int(greatest({bins - 1} - ({high:f} - {column}) * {bins} div {high - low:f}, 0)) AS bin"
    )
    rates = success_rates(attempts.where(f"{column} IS NOT NULL"), bin_index)
    all_bins = _equal_width_bins(attempts, low, high, bins, padding).join(
        rates, "bin", "left"
    )
    return all_bins.selectExpr(
        "bin", "lo", "hi", "(lo + hi) / 2 AS mid", "zeroifnull(n) AS n", "rate"
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered pair of ``columns`` in one scan, skipping rows with nulls.

    ``r`` is null if either column is constant. Integer pairs use exact sums of products, which is
    cheaper than a running covariance and avoids catastrophic cancellation.
    """
    int_columns = {
        name for name in columns if isinstance(df.schema[name].dataType, IntegralType)
    }
    pairs = [sorted((a, b)) for a in columns for b in columns]
    products = [
        f"sum(bigint({a}) * {b})" if {a, b} <= int_columns else "NULL" for a, b in pairs
    ]
    covariances = [
        "NULL" if {a, b} <= int_columns else f"covar_pop({a}, {b})" for a, b in pairs
    ]
    non_null_df = df.selectExpr(
        *(
            name if name in int_columns else f"double({name}) AS {name}"
            for name in columns
        )
    ).dropna()
    moments = non_null_df.selectExpr(
        "CAST(count(*) AS decimal(19, 0)) AS n",
        sql_array(
            (f"sum({name})" if name in int_columns else "NULL" for name in columns),
            "bigint",
        )
        + " AS sums",
        sql_array((f"min({name}) < max({name})" for name in columns), "boolean")
        + " AS varies",
        sql_array(products, "bigint") + " AS products",
        sql_array(covariances, "double") + " AS covariances",
    )
    n_cols = len(columns)

    def covariance_sql(a: str, b: str) -> str:
        numerator = f"n * bigint(products[{a} * {n_cols} + {b}]) - CAST(sums[{a}] AS decimal(19, 0)) * bigint(sums[{b}])"
        return f"coalesce(covariances[{a} * {n_cols} + {b}], double({numerator}) / double(n * n))"

    column_names = sql_texts(columns)
    r = f"{covariance_sql('a', 'b')} / sqrt({covariance_sql('a', 'a')} * {covariance_sql('b', 'b')})"
    return (
        moments.selectExpr("*", f"explode(sequence(0, {n_cols * n_cols - 1})) AS cell")
        .selectExpr("*", f"int(cell div {n_cols}) AS a", f"cell % {n_cols} AS b")
        .selectExpr(
            f"{column_names}[a] AS column_a",
            f"{column_names}[b] AS column_b",
            f"IF(varies[a] AND varies[b], greatest(-1D, least(1D, {r})), NULL) AS r",
        )
    )
