"""Test routing and its offline evaluation on cases small enough to verify by hand."""

from __future__ import annotations

import logging
import statistics
from dataclasses import replace
from decimal import Decimal

import pytest

from payroute import DEFAULTS
from payroute.functions.statistics import two_sided_p_value
from payroute.operators.comparison import profit_test
from payroute.operators.economics import FeeSchedule
from payroute.operators.features import get_valid_requests
from payroute.operators.replay import LOGGED_COLUMNS, replay
from payroute.operators.routing import Router, rank_providers, route_requests
from payroute.operators.sessions import sessionize
from payroute.plans.definitions import prepend_ctes
from payroute.plans.evaluation import (
    evaluate_routing_policy,
    paired_profit_test,
    uplift_by_segment,
)
from payroute.plans.inputs import read_sessions_and_router
from payroute.plans.routing import attach_fees, route_checkout_requests
from payroute.runtime import create_small_dataframe
from payroute.sources.tables import FEES, MODEL_NODES, REQUESTS
from payroute.trees.model import SuccessModel
from tests import brute_force, made_up
from tests.made_up import FEE_ROWS, attempt, constant_model, create_table_df
from tests.support import assert_same_rows, run_sql

ZERO_PROBS = dict.fromkeys(DEFAULTS.providers, 0.0)

FOUR_PURCHASES = [
    attempt(1, "05:55:00"),
    attempt(2, "06:05:00"),
    attempt(3, "06:14:00", "Goldcard", 1),
    attempt(4, "06:14:00", "Simplecard"),
    attempt(5, "06:24:01", "Moneycard"),
    attempt(6, "12:00:00", "Simplecard", 1),
    attempt(7, "18:00:00"),
]


def make_router(
    spark, probs: dict[str, float], fees=FEE_ROWS, settings=DEFAULTS
) -> Router:
    model = SuccessModel.from_nodes(
        create_table_df(spark, constant_model(probs), MODEL_NODES)
    )
    return Router(
        model, FeeSchedule.from_table(create_table_df(spark, fees, FEES)), settings
    )


def replay_log(spark, log, router: Router, *columns: str) -> list[tuple]:
    rows = (
        replay(sessionize(create_table_df(spark, log)), router)
        .select("purchase_group", *columns)
        .collect()
    )
    return [tuple(row)[1:] for row in sorted(rows)]


def create_checkout_df(spark, amount: str = "200.00"):
    return create_table_df(
        spark,
        [(1, "11.02.2024  10:00:00", "Germany", Decimal(amount), 0, "Master")],
        REQUESTS,
    )


def t_test(diffs: list[float]) -> tuple:
    if len(set(diffs)) < 2:
        return None, None
    t = statistics.mean(diffs) / (statistics.stdev(diffs) / len(diffs) ** 0.5)
    return t, brute_force.two_sided_p_value(t, len(diffs) - 1)


def test_business_value_is_revenue_minus_fees_and_opportunity_cost(spark):
    decision_df = route_requests(
        create_checkout_df(spark), make_router(spark, {"UK_Card": 0.25, "No fees": 1.0})
    )
    assert_same_rows(decision_df, [(1, "routed", "UK_Card", 0.25, 1.5, 2.5, -5.0)])


def test_ranks_all_providers_by_business_value(spark):
    expected_scores = [
        ("UK_Card", 0.279, 1.558, 3.348, -5.1316),
        ("Moneycard", 0.233, 2.699, 2.796, -7.2662),
        ("Simplecard", 0.097, 0.5485, 1.164, -8.0533),
        ("Goldcard", 0.332, 6.66, 3.984, -9.0888),
    ]
    router = make_router(spark, {psp: prob for psp, prob, *_ in expected_scores})
    ranked_df = rank_providers(
        get_valid_requests(create_checkout_df(spark, "240.00")), router
    )
    assert_same_rows(
        ranked_df, [(1, *row, rank) for rank, row in enumerate(expected_scores, 1)]
    )


def test_near_ties_are_broken_by_provider_order(spark):
    fees = [("C", 0, 9.0, 9.0), ("B", 1, 1.0, 1.0), ("A", 2, 1.0, 1.0)]
    router = make_router(spark, {"A": 0.5 + 1e-12, "B": 0.5, "C": 0.5}, fees)
    assert route_requests(create_checkout_df(spark), router).first().rec_psp == "B"
    ranked_df = rank_providers(
        get_valid_requests(create_checkout_df(spark)), router
    ).select("psp", "place")
    assert_same_rows(ranked_df, [("B", 1), ("A", 2), ("C", 3)])


def test_negative_amount_favours_provider_least_likely_to_succeed(spark):
    router = make_router(spark, {"Simplecard": 0.9, "Moneycard": 0.1})
    assert (
        route_requests(create_checkout_df(spark, "-500.00"), router).first().rec_psp
        == "Moneycard"
    )


def test_logged_outcomes_end_at_first_success(spark):
    outcomes = replay_log(
        spark, FOUR_PURCHASES, make_router(spark, ZERO_PROBS), *LOGGED_COLUMNS
    )
    assert outcomes == [
        (3, True, 12, -2),
        (1, False, 2, -2),
        (1, True, 1, 9),
        (1, False, 1, -1),
    ]


@pytest.mark.parametrize(
    ("simplecard", "expected"),
    [
        (1.0, [(1, 1, 9, 0), (1, 1, 9, 0), (1, 1, 9, 1), (1, 1, 9, 0)]),
        (0.0, [(4, 2, -2, 1), (1, 0.5, -0.5, 0), (1, 1, 9, 1), (1, 0.5, -0.5, 0)]),
    ],
)
def test_replay_uses_logged_outcome_when_policy_selects_logged_provider(
    spark, simplecard, expected
):
    router = make_router(spark, ZERO_PROBS | {"Simplecard": simplecard})
    assert (
        replay_log(
            spark,
            FOUR_PURCHASES,
            router,
            "n_attempts",
            "total_cost",
            "profit",
            "n_from_log",
        )
        == expected
    )


@pytest.mark.parametrize("cap", [1, 10])
def test_max_attempts_applies_only_to_policy(spark, cap):
    log = [attempt(tx_id, "10:00:00") for tx_id in range(12)]
    router = make_router(
        spark, ZERO_PROBS, settings=replace(DEFAULTS, max_attempts=cap)
    )
    assert replay_log(spark, log, router, "logged_n_attempts", "route") == [
        (12, ["Simplecard"] * cap)
    ]


def test_compiled_retries_match_loop_and_avoid_interpreted_aggregate(
    spark, dirty_dir, capsys
):
    results, uses_aggregate = [], []
    for min_rows in (500, 5000):
        settings = replace(
            DEFAULTS,
            max_attempts=4,
            hot_key_min_rows=900,
            compiled_retries_min_rows=min_rows,
        )
        outcomes_df = replay(
            *read_sessions_and_router(spark, dirty_dir, settings), [0.0, 0.04, 0.5]
        )
        results.append(outcomes_df.toArrow())
        outcomes_df.explain()
        uses_aggregate.append("aggregate(" in capsys.readouterr().out)
    assert_same_rows(*results, tolerance=0)
    routes = (
        results[0]
        .to_pandas()
        .assign(route=lambda pdf: pdf.route.map(tuple))
        .groupby("purchase_group")
        .route
    )
    assert uses_aggregate == [False, True] and set(routes.nunique()) == {1, 2}


def test_empty_model_produces_no_recommendations_or_attempts(spark):
    router = make_router(spark, {})
    assert replay_log(
        spark, FOUR_PURCHASES[:1], router, "n_attempts", "profit", "first_psp"
    ) == [(0, 0, None)]
    assert_same_rows(
        route_requests(create_checkout_df(spark), router).drop("request_id", "status"),
        [(None,) * 5],
    )
    assert (
        rank_providers(get_valid_requests(create_checkout_df(spark)), router).count()
        == 0
    )


@pytest.mark.parametrize(
    ("feature", "complaint"),
    [("hour", "node 3 is missing"), ("weather", "weather is unknown")],
)
def test_invalid_model_raises_value_error(spark, feature, complaint):
    nodes = [
        ("P", 0, 1, feature, 0.5, 9, 3, 0.5, 0.3),
        ("P", 0, 2, None, None, 4, 1, 0.4, 0.2),
    ]
    with pytest.raises(ValueError, match=complaint):
        SuccessModel.from_nodes(create_table_df(spark, nodes, MODEL_NODES))


@pytest.mark.parametrize(
    ("diffs", "expected"),
    [
        ([], (0, None, None, None, None, None)),
        ([2.0], (1, 2.0, None, None, None, None)),
        ([0.1] * 50, (50, 0.1, 0.0, None, 49, None)),
        ([1.0, 2.0, 3.0, 4.0, 5.0], (5, 3.0, 1.5811388, 4.2426407, 4, 0.0132356)),
    ],
)
def test_paired_t_test_matches_hand_computed_values(spark, diffs, expected):
    profits = [(diff, 0.0) for diff in diffs] + [(9.0, None)]
    sessions_df = create_small_dataframe(
        spark, profits, "profit double, logged_profit double"
    )
    assert_same_rows(profit_test(sessions_df), [expected], tolerance=1e-7)


def test_p_values_match_reference_across_degrees_of_freedom(spark):
    small_dof_cases = [
        (t, dof) for t in (0.0, -0.4, 1.99, 2.0, 9.0) for dof in (1, 7, 300)
    ]
    cases = {case: brute_force.two_sided_p_value(*case) for case in small_dof_cases}
    cases |= {
        (t, 10**11): 2 * statistics.NormalDist().cdf(-t) for t in (0.001, 1.0, 3.0)
    }
    cases[60.0, 10**6] = 0.0
    p_values_df = create_small_dataframe(
        spark, cases, "t double, dof bigint"
    ).selectExpr("t", "dof", two_sided_p_value("t", "dof"))
    assert {(t, dof): p for t, dof, p in p_values_df.collect()} == pytest.approx(
        cases, rel=1e-5, abs=0
    )


def test_paired_t_tests_match_reference_overall_and_by_segment(spark, dirty_dir):
    sql = "SELECT * FROM paired_profit JOIN session_attempts USING (purchase_group) WHERE attempt_number = 1"
    paired_pdf = run_sql(prepend_ctes(sql), dirty_dir).to_pandas()
    t, p_value = t_test(list(paired_pdf["diff"]))
    expected_overall = (
        len(paired_pdf),
        float(paired_pdf["diff"].mean()),
        float(paired_pdf["diff"].std()),
        t,
        len(paired_pdf) - 1,
        p_value,
    )
    assert_same_rows(
        paired_profit_test(spark, dirty_dir), [expected_overall], tolerance=1e-7
    )

    expected_segments = [
        (
            country,
            card,
            int(secured),
            len(segment_pdf),
            *map(float, segment_pdf[["logged_profit", "policy_profit"]].mean()),
        )
        + (float(segment_pdf["diff"].sum()), *t_test(list(segment_pdf["diff"])))
        for (country, card, secured), segment_pdf in paired_pdf.groupby(
            ["country", "card", "secured_3d"]
        )
    ]
    assert_same_rows(
        uplift_by_segment(spark, dirty_dir), expected_segments, tolerance=1e-7
    )


def test_reports_unknown_providers_and_unpriced_sessions(spark, tmp_path, caplog):
    log = [
        *FOUR_PURCHASES,
        attempt(8, "12:00:01", "Trialcard"),
        attempt(9, "18:00:01", "Trialcard"),
    ]
    data_dir = made_up.write_tables(tmp_path, payment_attempts=log)
    attach_fees(spark, data_dir, f"{tmp_path}/fees")
    errors = [
        record.message for record in caplog.records if record.levelno == logging.ERROR
    ]
    assert errors == [
        f"providers without fees: 1, with 2 attempts; see {tmp_path}/fees/unknown_providers"
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/fees/unknown_providers"),
        [("Trialcard", 2, "error")],
    )

    evaluate_routing_policy(spark, data_dir, f"{tmp_path}/out")
    unpriced_df = spark.read.parquet(f"{tmp_path}/out/unpriced_sessions")
    assert_same_rows(unpriced_df, [("100.00_Germany_Visa_20240205_180000", "warning")])
    assert spark.read.parquet(f"{tmp_path}/out/paired_test").first().n == 3
    assert spark.read.parquet(f"{tmp_path}/out/outcome_sources").count() == 2
    assert (
        spark.read.csv(f"{tmp_path}/out/outcomes_csv", sep=";", header=True).count()
        == 4
    )


def test_reports_all_unknown_providers_as_errors_without_truncation(
    spark, tmp_path, caplog
):
    log = [attempt(i, "10:00:00", f"Card {i}") for i in range(1, 31) for _ in range(i)]
    attach_fees(
        spark, made_up.write_tables(tmp_path, payment_attempts=log), f"{tmp_path}/fees"
    )
    report_df = spark.read.parquet(f"{tmp_path}/fees/unknown_providers")
    assert_same_rows(report_df, [(f"Card {i}", i, "error") for i in range(1, 31)])
    assert "providers without fees: 30, with 465 attempts" in caplog.text


def test_rejected_requests_are_deduplicated_and_quarantined_with_reason(
    spark, tmp_path
):
    valid_request = (1, "11.02.2024 10:00:00", "Germany", Decimal("20.00"), 0, "Visa")
    requests = [valid_request, (2, "30.02.2024 10:00:00", *valid_request[2:])] * 2 + [
        (3, *valid_request[1:4], 2, None)
    ]
    route_checkout_requests(
        spark,
        made_up.write_tables(tmp_path, checkout_requests=requests),
        f"{tmp_path}/out",
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert_same_rows(
        quarantine_df, [(*requests[1], "tmsp"), (*requests[4], "secured_3d")]
    )


def test_large_log_replay_uses_one_generate_operator_and_matches_small_log_replay(
    spark, dirty_dir, capsys
):
    sessions, router = read_sessions_and_router(spark, dirty_dir, DEFAULTS)
    costs = [percent / 100 for percent in DEFAULTS.cost_sweep_percent]
    large_replay_df = replay(replace(sessions, estimated_rows=10**9), router, costs)
    large_replay_df.explain()
    assert capsys.readouterr().out.count("Generate") == 1
    assert_same_rows(large_replay_df, replay(sessions, router, costs), tolerance=0)
