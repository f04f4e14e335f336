"""Every job that has a plain-SQL definition must return exactly what that SQL returns."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import pytest

from payroute import DEFAULTS
from payroute.plans.catalog import discover_batch_jobs
from payroute.plans.definitions import SQL_FOLDER, definition
from payroute.runtime import run_concurrently
from tests.support import assert_same_rows, run_sql, sample_dir

JOBS = {
    name: job
    for name, job in discover_batch_jobs().items()
    if (SQL_FOLDER / f"{name}.sql").exists()
}

# Together, these jobs cover every column produced by sessionization.
SESSION_JOBS = [
    "sessionize_attempts",
    "build_feature_table",
    "retried_session_attempts",
    "provider_transitions",
    "session_context",
    "session_gap_sensitivity",
    "logged_outcomes",
    "policy_outcomes",
]


def assert_as_defined(spark, name: str, data_dir: str, **options) -> None:
    try:
        actual = JOBS[name](spark, data_dir, **options).toArrow()
        expected = run_sql(definition(name), data_dir)
        assert actual.column_names == expected.column_names
        assert_same_rows(actual, expected)
    except Exception as exc:
        exc.add_note(f"on the tables in {data_dir}")
        raise


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_sample_dirty_and_empty_tables(
    spark, dirty_dir, empty_dir, name
):
    data_dirs = [sample_dir(), dirty_dir, empty_dir]
    run_concurrently(
        spark,
        *(partial(assert_as_defined, spark, name, data_dir) for data_dir in data_dirs),
    )


@pytest.mark.parametrize("name", SESSION_JOBS)
def test_job_matches_sql_with_hot_keys(spark, dirty_dir, name):
    assert_as_defined(
        spark, name, dirty_dir, settings=replace(DEFAULTS, hot_key_min_rows=100)
    )


def test_cost_sensitivity_matches_sql_with_compiled_retries(spark, dirty_dir):
    assert_as_defined(
        spark,
        "cost_sensitivity",
        dirty_dir,
        settings=replace(DEFAULTS, compiled_retries_min_rows=0),
    )
