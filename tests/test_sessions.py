from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import count, spark_partition_id

from payroute import DEFAULTS
from payroute.operators import purchases
from payroute.operators.features import feature_table
from payroute.operators.purchases import (
    paginate_session_attempts,
    build_purchase_records,
)
from payroute.operators.sessions import sessionize
from tests import brute_force
from tests.made_up import attempt, create_table_df, random_log
from tests.support import assert_same_rows, configured

HOT_KEY_SETTINGS = replace(DEFAULTS, hot_key_min_rows=60)

SESSION_COLUMNS = [
    "purchase_group",
    "attempt_number",
    "tx_id",
    "first_ts",
    "last_ts",
    "n_rows",
    "any_success",
]


def make_attempt_burst(n: int, interval_seconds: float, first_id: int = 0) -> list:
    timestamps = [
        str(datetime(2024, 3, 30, 12) + timedelta(seconds=i * interval_seconds))
        for i in range(n)
    ]
    return [
        attempt(first_id + i, ts, DEFAULTS.providers[i % 3], int(i % 7 == 6))
        for i, ts in enumerate(timestamps)
    ]


SKEWED_LOGS = {
    "steady sales": random_log(200, dirt=0.1),
    "a rush within minutes": random_log(200) + make_attempt_burst(400, 0.5),
    "one instant": random_log(200) + make_attempt_burst(400, 0),
    "copies of one row": random_log(200)
    + make_attempt_burst(3, 1)
    + make_attempt_burst(1, 0, first_id=50) * 400,
}


def test_gap_is_measured_from_previous_attempt_and_success_does_not_close_session(
    spark,
):
    log = [
        attempt(1, "05:55:00"),
        attempt(2, "06:05:00"),
        attempt(4, "06:14:00", "Simplecard"),
        attempt(3, "06:14:00", "Goldcard", 1),
        attempt(5, "06:24:00.000001", "Moneycard"),
        attempt(6, "06:25:00", success=2),
    ]
    columns = [
        "tx_id",
        "purchase_group",
        "new_group",
        "group_id",
        "n_previous_attempts",
        "n_previous_failures",
    ]
    first_group = "100.00_Germany_Visa_20240205_055500"
    second_group = "100.00_Germany_Visa_20240205_062400"
    assert_same_rows(
        sessionize(create_table_df(spark, log))
        .attempts()
        .select(*columns, "tried_uk_card"),
        [
            (1, first_group, False, 0, 0, 0, 0),
            (2, first_group, False, 0, 1, 1, 1),
            (3, first_group, False, 0, 2, 2, 2),
            (4, first_group, False, 0, 3, 2, 2),
            (5, second_group, True, 1, 0, 0, 0),
        ],
    )


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "America/New_York"])
def test_features_are_unaffected_by_dst_gap(spark, zone):
    timestamps = [
        "2024-03-10 02:30:00",
        "2024-03-31 01:58:00",
        "2024-03-31 02:30:00",
        "2024-03-31 03:01:00",
    ]
    log = [attempt(tx_id, ts) for tx_id, ts in enumerate(timestamps)]
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        assert_same_rows(
            feature_table(sessionize(create_table_df(spark, log))),
            brute_force.build_feature_rows(log),
        )


@pytest.mark.parametrize("shape", SKEWED_LOGS)
def test_hot_key_sessions_match_reference_implementation(spark, shape):
    log = SKEWED_LOGS[shape]
    sessions = sessionize(create_table_df(spark, log).repartition(8), HOT_KEY_SETTINGS)
    expected = [
        (
            group,
            i + 1,
            row.tx_id,
            rows[0].tmsp,
            rows[-1].tmsp,
            len(rows),
            any(r.success for r in rows),
        )
        + ((rows[i - 1].psp, rows[i - 1].success) if i else (None, None))
        for group, rows in brute_force.sessions(log).items()
        for i, row in enumerate(rows)
    ]
    assert len(sessions.parts) == 2
    assert_same_rows(
        sessions.attempts().select(*SESSION_COLUMNS, "previous.*"), expected
    )
    assert_same_rows(feature_table(sessions), brute_force.build_feature_rows(log))


@pytest.mark.parametrize("shape", SKEWED_LOGS)
def test_hot_key_is_spread_across_partitions_despite_aqe_coalescing(spark, shape):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        attempts_df = sessionize(
            create_table_df(spark, SKEWED_LOGS[shape]).repartition(8), HOT_KEY_SETTINGS
        ).attempts()
        attempts_pdf = attempts_df.select(
            "transaction_key", "attempt_number", spark_partition_id().alias("task")
        ).toPandas()
    hot_key_pdf = attempts_pdf[
        attempts_pdf.transaction_key == attempts_pdf.transaction_key.mode()[0]
    ]
    assert hot_key_pdf.task.nunique() >= 3
    assert hot_key_pdf.task.value_counts(normalize=True).max() < 0.7


def test_custom_session_gap_applies_to_regular_and_hot_keys(spark):
    log = random_log(150, seed=2)
    expected = [
        (group, len(rows))
        for group, rows in brute_force.sessions(log, gap_seconds=45).items()
    ]
    for settings in (DEFAULTS, HOT_KEY_SETTINGS):
        sessions = sessionize(
            create_table_df(spark, log), replace(settings, session_gap_seconds=45)
        )
        assert_same_rows(
            sessions.summarize(count("*").alias("n")).select("purchase_group", "n"),
            expected,
        )


def test_pagination_preserves_attempt_order(spark):
    pages = sorted(
        paginate_session_attempts(
            sessionize(create_table_df(spark, make_attempt_burst(25, 1))), page_size=10
        ).collect()
    )
    assert [(page.page, page.n_rows, len(page.attempts)) for page in pages] == [
        (0, 25, 10),
        (1, 25, 10),
        (2, 25, 5),
    ]
    assert [row.tx_id for page in pages for row in page.attempts] == list(range(25))


def test_hot_key_purchase_record_is_reassembled_from_pages(spark, monkeypatch):
    monkeypatch.setattr(purchases, "PAGE_SIZE", 7)
    attempts_df = create_table_df(spark, SKEWED_LOGS["a rush within minutes"])
    assert_same_rows(
        build_purchase_records(sessionize(attempts_df, HOT_KEY_SETTINGS)),
        build_purchase_records(sessionize(attempts_df)),
    )


def test_features_use_configured_categories(spark):
    settings = replace(
        DEFAULTS, countries=("Côte d'Ivoire",), cards=(), providers=("Pay ${x} \\ 1",)
    )
    log = [
        attempt(tx_id, "10:00:00", "Pay ${x} \\ 1", country="Côte d'Ivoire")
        for tx_id in (1, 2)
    ]
    features_df = feature_table(
        sessionize(create_table_df(spark, log), settings), settings
    )
    assert_same_rows(
        features_df.select("tx_id", "in_c_te_d_ivoire", "tried_pay_x_1"),
        [(1, 1, 0), (2, 1, 1)],
    )


def test_partition_count_scales_with_input_size(spark):
    log = [attempt(tx_id, "10:00:00") for tx_id in range(2000)]
    log = [row._replace(amount=row.amount + row.tx_id // 2) for row in log]
    features_df = feature_table(
        sessionize(
            create_table_df(spark, log), replace(HOT_KEY_SETTINGS, rows_per_task=50)
        )
    )
    assert (
        max(
            row["count"]
            for row in features_df.groupBy(spark_partition_id()).count().collect()
        )
        <= 100
    )
    assert_same_rows(features_df, brute_force.build_feature_rows(log))
