"""Test the physical plan properties that determine how jobs scale on a large cluster."""

from __future__ import annotations

import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from payroute import DEFAULTS
from payroute.operators.rates import compute_rates_by_dimension, aggregate_by_dimensions
from payroute.plans.catalog import accepts_parameter, discover_batch_jobs
from payroute.runtime import staged
from payroute.sources.tables import ATTEMPTS, Table
from tests.support import sample_dir

TRAINING_JOBS = {
    "fit_provider_trees",
    "fit_binned_trees",
    "best_split_per_feature",
    "backtest_latest_month",
}

# Fully lazy jobs: the returned query plan contains all of their work.
LAZY_JOBS = [
    name
    for name, job in discover_batch_jobs().items()
    if not accepts_parameter(job, "out_dir") and name not in TRAINING_JOBS
]

HOT_KEY_SETTINGS = replace(DEFAULTS, hot_key_min_rows=200, max_depths=(2,))

# Maximum scans of the attempt log per job when there is a hot key, including the scan that estimates rows per key.
MAX_SCANS = {
    "sessionize_attempts": 3,
    "split_sessions": 3,
    "profile_attempt_log": 6,
    "success_rate_report": 1,
    "build_feature_table": 4,
    "evaluate_routing_policy": 3,
    "cost_sensitivity": 4,
    "tune_provider_models": 3,
    "train_calibrated_models": 3,
    "run_routing_study": 10,
    "time_ordered_attempts": 2,
    "ingest_attempt_files": 0,
    "route_checkout_requests": 0,
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(name: str, mode: str = "simple", **options) -> str:
        discover_batch_jobs()[name](spark, sample_dir(), **options).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_lazy_jobs_avoid_cross_joins_and_python_udfs(plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InPandas|InArrow", plan_of(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "sessionize_attempts",
        "recommend_for_attempts",
        "policy_outcomes",
        "paired_profit",
    ],
)
def test_plan_has_one_scan_one_shuffle_one_sort_and_no_join(plan_of, name):
    plan = plan_of(name)
    assert [
        plan.count(operator)
        for operator in ("FileScan", "- Exchange", "- Sort", "Join")
    ] == [1, 1, 1, 0]


@pytest.mark.parametrize(
    "name",
    [
        "tree_auc",
        "stored_model_metrics",
        "provider_mix",
        "uplift_by_segment",
        "score_providers",
    ],
)
def test_filters_do_not_reevaluate_tree_expressions(plan_of, name):
    assert not [
        line
        for line in plan_of(name).splitlines()
        if "- Filter" in line and "lambdafunction" in line
    ]


@pytest.mark.parametrize(("name", "most_scans"), MAX_SCANS.items())
def test_write_jobs_stay_within_scan_limit_and_avoid_cross_joins(
    spark, monkeypatch, name, most_scans
):
    original_read = Table.read
    original_write = DataFrameWriter.parquet
    plans = []
    n_rows = ATTEMPTS.read(spark, sample_dir()).count()
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def read_and_count_rows(table, *args):
        df = original_read(table, *args)
        return df.mapInArrow(count_rows, df.schema) if table is ATTEMPTS else df

    def capture_plan_and_write(writer, *args):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args)

    monkeypatch.setattr(Table, "read", read_and_count_rows)
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    job = discover_batch_jobs()[name]
    staged(
        job(
            spark,
            sample_dir(),
            **(
                {"settings": HOT_KEY_SETTINGS}
                if accepts_parameter(job, "settings")
                else {}
            ),
        )
    )
    assert most_scans * n_rows >= rows_read.value >= min(most_scans, 1) * n_rows
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas", "".join(plans))
    assert name != "ingest_attempt_files" or "InMemoryRelation" not in "".join(plans)
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*"))


def test_ranking_uses_one_window_and_no_join(spark, plan_of, capsys):
    compute_rates_by_dimension(
        aggregate_by_dimensions(ATTEMPTS.read(spark, sample_dir()))
    ).explain()
    plans = capsys.readouterr().out, plan_of("provider_means")
    assert [(plan.count("- Exchange"), plan.count("Join")) for plan in plans] == [
        (3, 0),
        (2, 0),
    ]


def test_validity_and_hot_key_filters_are_pushed_down(plan_of):
    plan = plan_of("sessionize_attempts", "formatted", settings=HOT_KEY_SETTINGS)
    (pushed_filters,) = re.findall(rf"{ATTEMPTS.file_name}]\nPushedFilters: (.*)", plan)
    assert (
        "In(success, [0,1])" in pushed_filters
        and "Not(EqualTo(amount,49.90))" in pushed_filters
    )


def test_single_column_report_prunes_unused_columns(plan_of):
    read_schemas = re.findall(
        "ReadSchema: (.*)", plan_of("amount_quantiles", "formatted")
    )
    assert set(read_schemas) == {"struct<amount:decimal(12,2)>"}


def test_gap_sensitivity_avoids_second_shuffle_and_session_aggregation(plan_of):
    plan = plan_of("session_gap_sensitivity")
    assert (
        plan.count("Exchange hashpartitioning(transaction_key") == 1
        and "keys=[transaction_key" not in plan
    )
