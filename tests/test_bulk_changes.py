"""Large batches and updates must produce the same tables as small ones and shuffle each attempt only a few times."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from payroute import DEFAULTS, sieve
from payroute.plans.corrections import refresh_feature_table
from payroute.plans.inputs import read_router, read_schedule
from payroute.sources.keyed_table import KeyedTable
from payroute.sources.tables import Table
from payroute.streaming.purchases import RetryAdviceJob, SessionOutcomesJob
from tests import brute_force, made_up
from tests.made_up import attempt, create_table_df
from tests.support import assert_same_rows, configured, rows_of, count_shuffled_rows

BULK_SETTINGS = replace(DEFAULTS, rows_per_task=300, hot_key_min_rows=200)

# Each purchase has a unique amount and eight failed attempts, one minute apart.
LOG = [
    attempt(
        8 * purchase + k,
        str(datetime(2024, 2, 5, 10) + timedelta(minutes=k)),
        "UK_Card",
        0,
    )._replace(amount=Decimal(purchase))
    for purchase in range(250)
    for k in range(8)
]


@pytest.fixture(autouse=True)
def too_large_to_broadcast(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def run_in_two_batches(spark, job) -> int:
    """Process two batches, collect the result and return the number of shuffled rows.

    The first attempt in the log arrives late, in the second batch.
    """

    def run() -> None:
        job.process(create_table_df(spark, LOG[1:1000]), 1)
        job.process(create_table_df(spark, LOG[:1] + LOG[1000:]), 2)
        job.result().collect()

    return count_shuffled_rows(spark, run)


@pytest.mark.parametrize(("words", "most"), [(sieve.WORDS, 205), (1, 1001)])
def test_prefilter_preserves_rows_and_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = spark.range(1001).selectExpr("nullif(id, 1000) AS id")
    keys = df.where("id < 200 OR id IS NULL").selectExpr("int(id) AS id")
    candidates, unmatched = map(rows_of, sieve.prefilter_by_keys(df, keys, ["id"]))
    assert_same_rows(candidates + unmatched, df)
    assert set(rows_of(keys)) <= set(candidates) and len(candidates) <= most


def test_deletes_apply_with_or_without_group_key(spark, tmp_path):
    schema = Table("members", {"key": "int", "team": "string"})
    ungrouped = KeyedTable(spark, str(tmp_path), schema, ("key",))
    grouped = replace(ungrouped, replaced_by="team")
    grouped.commit(0, create_table_df(spark, [(1, "a"), (2, "b"), (3, "c")], schema))
    grouped.commit(
        1,
        create_table_df(spark, [(1, "d")], schema),
        removed=create_table_df(spark, [(1, "a")], schema),
    )
    assert rows_of(grouped.read()) == [(1, "d"), (2, "b"), (3, "c")]
    ungrouped.commit(
        2,
        create_table_df(spark, [], schema),
        removed=create_table_df(spark, [(2, "b")], schema),
    )
    assert rows_of(grouped.read()) == [(1, "d"), (3, "c")]


def test_retry_advice_does_not_shuffle_unchanged_history(spark, dirty_dir, tmp_path):
    job = RetryAdviceJob(
        spark, str(tmp_path), read_router(spark, dirty_dir, BULK_SETTINGS)
    )
    # One shuffle each for sessionisation, retry advice and load estimation, which reads a log this small in full.
    assert run_in_two_batches(spark, job) < 4 * len(LOG)
    expected = [row[:3] for row in brute_force.build_feature_rows(LOG)]
    assert_same_rows(
        job.result().select("purchase_group", "attempt_number", "tx_id"), expected
    )


def test_refresh_does_not_shuffle_unchanged_features(spark, tmp_path):
    log = LOG + LOG[:3]
    updates = [(1, LOG[-1].tmsp, *LOG[8]._replace(success=None))]
    data_dir = made_up.write_tables(
        tmp_path, payment_attempts=log, attempt_updates=updates
    )
    refreshed = []

    def refresh() -> None:
        refreshed.extend(
            rows_of(refresh_feature_table(spark, data_dir, settings=BULK_SETTINGS))
        )

    # One shuffle each for the IDs, the stored log, sessionisation and load estimation.
    assert count_shuffled_rows(spark, refresh) < 5 * len(LOG)
    assert_same_rows(
        refreshed,
        brute_force.build_feature_rows(brute_force.apply_updates(log, updates)),
    )


def test_session_totals_aggregate_failure_runs_before_shuffle(
    spark, dirty_dir, tmp_path
):
    schedule = read_schedule(spark, dirty_dir)
    job = SessionOutcomesJob(spark, str(tmp_path), schedule, BULK_SETTINGS)
    assert run_in_two_batches(spark, job) < len(LOG)
    expected = [
        (group, 8, 8 * schedule.fees["UK_Card"].failure)
        for group in brute_force.sessions(LOG)
    ]
    assert_same_rows(
        job.result().select("purchase_group", "n_attempts", "total_cost"), expected
    )
