"""Test ordering, distributions and approximate statistics against NumPy and pandas."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from payroute.operators import distributions
from payroute.operators.estimates import binned_auc
from payroute.operators.metrics import compute_model_metrics
from payroute.operators.ordering import add_row_numbers, add_range_partitions
from payroute.operators.quality import missing_values
from payroute.operators.rates import summarize_provider_traffic
from payroute.plans.definitions import definition
from payroute.plans.profiling import approx_amount_quantiles, approx_distinct_keys
from payroute.plans.stored_model import approx_model_auc
from payroute.runtime import create_small_dataframe
from tests import brute_force
from tests.support import assert_same_rows, configured, rows_of, run_sql, sample_dir


def create_amounts_df(spark, *values: str):
    return create_small_dataframe(
        spark,
        [(Decimal(value), 1) for value in values],
        "amount decimal(12,2), success int",
    )


def test_skewed_sort_key_is_split_across_partitions_with_contiguous_row_numbers(spark):
    df = spark.range(0, 4000, 1, 8).selectExpr(
        "IF(id % 3 = 0, id, 7) AS value", "int(id % 5 = 0) AS part"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            add_range_partitions(df, ["value"])
            .where("value = 7")
            .select("slice")
            .distinct()
            .count()
            >= 4
        )
        numbered_pdf = add_row_numbers(
            df, [desc("value")], "place", by=["part"]
        ).toPandas()
    for _, group in numbered_pdf.sort_values("place").groupby("part"):
        assert (
            list(group.place) == list(range(len(group)))
            and group.value.is_monotonic_decreasing
        )


def test_equal_values_share_a_rank(spark):
    values = ["0", "0", "-1000000000", "0.5", "0.51"]
    rows = [(str(i), Decimal(value), i % 2) for i, value in enumerate(values)]
    ranked_df = summarize_provider_traffic(
        create_small_dataframe(
            spark, rows, "psp string, amount decimal(12,2), secured_3d int"
        )
    )
    ranks = ranked_df.orderBy("psp").select("amount_rank", "secured_rank").collect()
    assert ranks == [(3, 3), (3, 1), (5, 3), (2, 1), (1, 3)]


@pytest.mark.parametrize("n", [1, 2, 4, 1001])
def test_quantile_interpolation_matches_numpy(spark, n):
    values = np.round(np.random.default_rng(n).standard_cauchy(n), 1)
    percentiles = [0, 5, 25, 50, 99, 100]
    quantiles_df = distributions.quantiles(
        spark.createDataFrame(pd.DataFrame({"x": values})), "x", percentiles
    )
    assert_same_rows(
        quantiles_df,
        zip(percentiles, np.percentile(values, percentiles).tolist(), strict=True),
    )


def test_amounts_on_bin_edges_are_binned_exactly(spark):
    df = create_amounts_df(spark, "-0.10", "0.00", "0.10", "0.20")
    assert [
        row.n
        for row in distributions.histogram(df, "amount", 3).orderBy("bin").collect()
    ] == [1, 1, 2]
    assert [
        row.n
        for row in distributions.success_by_bin(df, "amount", 3)
        .orderBy("bin")
        .collect()
    ] == [2, 1, 1]


@pytest.mark.parametrize(
    ("amount", "reach"),
    [("0.00", 0.001), ("-20.00", 0.02), ("9999999999.99", 9999999.99999)],
)
def test_bin_range_is_padded_for_constant_amounts(spark, amount, reach):
    df = create_amounts_df(spark, amount, amount)
    x = float(amount)
    assert_same_rows(
        distributions.histogram(df, "amount", 2),
        [(0, x - 0.5, x, 0), (1, x, x + 0.5, 2)],
    )
    assert_same_rows(
        distributions.success_by_bin(df, "amount", 2),
        [
            (0, x - reach, x, x - reach / 2, 2, 1.0),
            (1, x, x + reach, x + reach / 2, 0, None),
        ],
    )


def test_box_stats_uses_inclusive_iqr_fences_and_clamps_whiskers_to_quartiles(spark):
    boundary_stats_df = distributions.box_stats(
        create_amounts_df(spark, "0.10", "0.10", "0.20", "0.30", "0.60"),
        "amount",
        "success",
    )
    assert_same_rows(boundary_stats_df, [(1, 5, 0.1, 0.2, 0.3, 0.1, 0.6, 0)])
    outlier_stats_df = distributions.box_stats(
        create_amounts_df(spark, "1.00", "1.00", "1.00", "101.00"), "amount", "success"
    )
    assert_same_rows(outlier_stats_df, [(1, 4, 1.0, 1.0, 26.0, 1.0, 26.0, 1)])


def test_correlation_is_stable_with_large_offset_and_null_for_constant_column(spark):
    df = spark.range(100).selectExpr(
        "int(id % 7) AS a", "1e9 + id % 7 / 4 AS b", "0.1 AS c", "int(6 - id % 7) AS d"
    )
    corr = {
        (a, b): value
        for a, b, value in rows_of(distributions.correlations(df, list("abcd")))
    }
    assert [
        corr["a", "b"],
        corr["b", "d"],
        corr["a", "d"],
        corr["b", "b"],
    ] == pytest.approx([1, -1, -1, 1], abs=1e-6)
    assert corr["a", "c"] is corr["c", "c"] is None


def test_missing_values_counts_nan_and_rounds_half_to_even(spark):
    df = spark.range(800).selectExpr(
        "IF(id < 1, double('nan'), 0D) AS a", "IF(id < 3, NULL, 'NA') AS b"
    )
    assert_same_rows(
        missing_values(df), [("a", "double", 1, 0.12), ("b", "string", 3, 0.38)]
    )


def test_auc_counts_ties_as_one_half(spark):
    rows = [
        ("a", 0.1, 0),
        ("a", 0.4, 0),
        ("a", 0.1 + 0.1 + 0.2 + 1e-15, 1),
        ("a", 0.8, 1),
        (None, 0.5, 1),
    ]
    metrics_df = compute_model_metrics(
        create_small_dataframe(spark, rows, "psp string, prob double, success int"),
        ["psp"],
    )
    assert_same_rows(metrics_df, [("a", 4, 2, 0.875, 0.1425), (None, 1, 1, None, None)])


def test_binned_auc_refines_bins_when_scores_fall_in_one_bin(spark):
    df = spark.range(100).selectExpr(
        "'P' AS psp", "int(id % 2) AS success", "0.3 + id % 2 * 1e-8 AS prob"
    )
    assert_same_rows(binned_auc(df), [("psp:P", 100, 50, 1.0), ("all", 100, 50, 1.0)])


def test_approx_auc_is_within_error_bound(spark, empty_dir):
    scored_pdf = run_sql(definition("scored_attempts"), sample_dir()).to_pandas()
    scopes = [
        ("all", scored_pdf),
        *((f"psp:{psp}", rows) for psp, rows in scored_pdf.groupby("psp")),
    ]
    expected = [
        (
            scope,
            len(rows),
            int(rows.success.sum()),
            brute_force.auc(rows.prob.to_numpy(), rows.success.to_numpy()),
        )
        for scope, rows in scopes
    ]
    assert_same_rows(approx_model_auc(spark, sample_dir()), expected, tolerance=0.001)
    assert_same_rows(approx_model_auc(spark, empty_dir), [("all", 0, 0, None)])


def test_approx_quantiles_are_observed_values_within_rank_error_bound(spark, dirty_dir):
    for data_dir in (dirty_dir, sample_dir("sf0.1")):
        valid_pdf = (
            run_sql(definition("valid_attempts"), data_dir)
            .select(["psp", "amount"])
            .to_pandas()
        )
        sorted_amounts = {
            psp: np.sort(rows.amount.to_numpy(dtype=float))
            for psp, rows in valid_pdf.groupby("psp")
        }
        estimates = rows_of(approx_amount_quantiles(spark, data_dir))
        assert len(estimates) == 7 * len(sorted_amounts)
        for psp, pct, n, value in estimates:
            left_index, right_index = (
                np.searchsorted(sorted_amounts[psp], float(value), side)
                for side in ("left", "right")
            )
            assert n == len(sorted_amounts[psp]) and left_index < right_index
            assert (
                left_index + 1 - (0.001 * n + 1)
                <= n * pct / 100
                <= right_index + (0.001 * n + 1)
            )


def test_approx_distinct_key_counts_are_within_five_percent(
    spark, dirty_dir, empty_dir
):
    for data_dir in (dirty_dir, empty_dir, sample_dir("sf0.01")):
        valid_pdf = run_sql(definition("valid_attempts"), data_dir).to_pandas()
        rows_by_period = {"all": valid_pdf} | {
            str(day): rows for day, rows in valid_pdf.groupby(valid_pdf.tmsp.dt.date)
        }
        estimates = rows_of(approx_distinct_keys(spark, data_dir))
        assert {period: n for period, n, _ in estimates} == {
            period: len(rows) for period, rows in rows_by_period.items()
        }
        for period, _, n_keys in estimates:
            exact_count = len(
                rows_by_period[period].drop_duplicates(["amount", "country", "card"])
            )
            assert n_keys == pytest.approx(exact_count, rel=0.05, abs=3)
