"""Check tuning reports, tree rules, payment deduplication and model monitoring against hand-computed results."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest

from payroute.plans import tuning_archive
from payroute.plans.ingestion import dedup_attempts
from payroute.plans.oversight import audit_routing_gain, feature_drift_report
from payroute.plans.stored_model import tree_rules
from tests import made_up
from tests.made_up import attempt
from tests.support import assert_same_rows

# Mean 0.7 and standard deviation sqrt(0.0005), giving a standard error of 0.01.
HIGH_VARIANCE_AUCS = [0.675, 0.675, 0.7, 0.725, 0.725]


def make_trial(
    trial_id: int,
    aucs: list | float | None,
    params=(4, 20, 50),
    size=(9, 4),
    run=1,
    train_auc=0.8,
) -> tuple:
    return (
        trial_id,
        run,
        "P",
        *params,
        "balanced",
        [aucs] * 5 if isinstance(aucs, float) else aucs,
        train_auc,
        *size,
    )


def test_one_standard_error_rule_tie_breakers(spark, tmp_path):
    # In each run the winner leads on one criterion, ties on those before it and loses on all that follow.
    tie_break_cases = [
        ((9, (6, 20, 50), (5, 4)), (1, (3, 160, 400), (6, 3))),
        ((9, (6, 20, 50), (5, 3)), (1, (4, 160, 400), (5, 4))),
        ((9, (4, 20, 50), (5, 3)), (1, (5, 160, 400), (5, 3))),
        ((9, (4, 80, 50), (5, 3)), (1, (4, 40, 400), (5, 3))),
        ((9, (4, 80, 200), (5, 3)), (1, (4, 80, 100), (5, 3))),
        ((1, (4, 80, 200), (5, 3)), (9, (4, 80, 200), (5, 3))),
    ]
    trials = [make_trial(999, None, run=99)]
    expected = [(99, "P", *[None] * 12, 0, 0)]
    for run, ((winner_id, params, size), (loser_id, *loser_args)) in enumerate(
        tie_break_cases
    ):
        trials += [
            make_trial(10 * run + winner_id, 0.691, params, size, run),
            make_trial(10 * run + loser_id, 0.699, *loser_args, run),
        ]
        trials += [
            make_trial(10 * run, HIGH_VARIANCE_AUCS, run=run),
            make_trial(10 * run + 2, 0.689, size=(2, 1), run=run),
        ]
        expected.append(
            (
                run,
                "P",
                10 * run + winner_id,
                *params,
                "balanced",
                5,
                0.691,
                0.0,
                0.8,
                0.109,
                0.7,
                0.69,
                3,
                4,
            )
        )
    data_dir = made_up.write_tables(tmp_path, tuning_trials=trials)

    assert_same_rows(
        tuning_archive.save_chosen_parameters(spark, data_dir, f"{tmp_path}/out"),
        expected,
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/untuned_providers"), [(99, "P", "warning")]
    )
    selected = tuning_archive.select_one_se(spark, data_dir).select("trial_id", "delta")
    assert_same_rows(selected, [(row[2], row[2] and 0.009) for row in expected])


def test_ranking_pivot_and_diagnostics(spark, tmp_path):
    trials = [
        make_trial(1, HIGH_VARIANCE_AUCS),
        make_trial(2, 0.7, (3, 40, 50), train_auc=None),
        make_trial(3, 0.6),
    ]
    trials += [
        make_trial(4, 0.65, (4, 20, 100)),
        make_trial(5, [0.9] * 4),
        make_trial(6, math.nan),
    ]
    trials += [make_trial(trial_id, 0.5, (9, 20, 50)) for trial_id in range(20, 10, -1)]
    data_dir = made_up.write_tables(tmp_path, tuning_trials=trials)

    ranking = tuning_archive.top_configs(spark, data_dir).select("place", "trial_id")
    assert_same_rows(ranking, enumerate([2, 1, 4, 3, 11, 12, 13, 14, 15, 16], 1))
    assert_same_rows(
        tuning_archive.tuning_pivot(spark, data_dir).drop("run_id", "psp"),
        [
            ("min_samples_leaf", 20, None, 0.65, None, None),
            ("min_samples_leaf", 40, 0.7, None, None, None),
            ("min_samples_split", 50, None, 0.65, None, None),
            ("min_samples_split", 100, None, 0.65, None, None),
        ],
    )
    diagnostics = tuning_archive.tuning_diagnostics(spark, data_dir).where(
        "trial_id < 10"
    )
    assert_same_rows(
        diagnostics.select("trial_id", "cv_auc_se", "overfit_gap", "mean_se_at_depth"),
        [
            (1, 0.01, 0.1, 0.01 / 3),
            (2, 0.0, None, 0.0),
            (3, 0.0, 0.2, 0.01 / 3),
            (4, 0.0, 0.15, 0.01 / 3),
        ],
    )


def test_tree_rules_describe_decision_path_from_root(spark, tmp_path):
    splits = {
        1: ("amount", 8.5),
        2: ("amount", -0.12345),
        3: ("hour", None),
        4: (),
        5: (),
        6: (),
        7: (),
    }
    nodes = [
        ("P", -1, n, *(split or (None, None)), 400 // n, 9, n / 10, 0.2)
        for n, split in splits.items()
    ]
    rules = tree_rules(spark, made_up.write_tables(tmp_path, model_nodes=nodes))
    assert_same_rows(
        rules.where("node_no IN (1, 3, 4, 5, 6)").drop("psp", "truncated"),
        [
            (1, 0, "", 1.0, 0.1, 0.18, "Failure", False),
            (3, 1, "amount > 8.500", 0.3325, 0.3, 0.42, "Failure", False),
            (
                4,
                2,
                "amount <= 8.500 and amount <= -0.123",
                0.25,
                0.4,
                0.48,
                "Failure",
                True,
            ),
            (
                5,
                2,
                "amount <= 8.500 and amount > -0.123",
                0.2,
                0.5,
                0.5,
                "Failure",
                True,
            ),
            (6, 2, None, 0.165, 0.6, 0.48, "Success", True),
        ],
    )


def test_dedup_keeps_lowest_id_of_duplicate_payments(spark, tmp_path):
    payment = attempt(7, "10:00:00", card=None)
    empty_card_payment = attempt(9, "10:00:00", card="")
    log = [payment, payment, payment._replace(tx_id=5), empty_card_payment]
    result = dedup_attempts(spark, made_up.write_tables(tmp_path, payment_attempts=log))
    assert_same_rows(result, [(5, *payment[1:], 3, 2), (*empty_card_payment, 1, 1)])


def test_audit_weights_matches_by_inverse_propensity(spark, tmp_path):
    # The model always picks Simplecard, which handled one of the three first attempts sent to a candidate provider.
    log = [
        attempt(1, "01:00:00", "Simplecard", 1),
        attempt(2, "02:00:00"),
        attempt(3, "03:00:00"),
    ]
    log += [attempt(4, "03:01:00", "Simplecard"), attempt(5, "05:00:00", "Goldcard", 1)]
    model = made_up.constant_model({"Simplecard": 0.5, "UK_Card": 0.1})
    audit = audit_routing_gain(
        spark, made_up.write_tables(tmp_path, payment_attempts=log, model_nodes=model)
    )
    success = (1 / 3, 0.5, 1.0, 1.0, 2 / 3, 1 / 6)
    profit = (7 / 3, 4.25, 9.0, 9.0, 20 / 3, 17 / 12)
    assert_same_rows(audit, [("success", 3, 1, *success), ("profit", 3, 1, *profit)])


def test_drift_keeps_duplicate_decile_edges_and_smooths_empty_bins(spark, tmp_path):
    log = [
        attempt(tx_id, "10:00:00", amount=amount)
        for tx_id, amount in enumerate([10, 10, 10, 20])
    ]
    requests = [(1, "05.02.2024 10:00:00", "Germany", Decimal("20.01"), 0, "Visa")] * 2
    data_dir = made_up.write_tables(
        tmp_path, payment_attempts=log, checkout_requests=requests
    )
    report = feature_drift_report(spark, data_dir)
    shares = [(3.5 / 5.5, 0.2), (1.5 / 5.5, 0.2), (0.5 / 5.5, 0.6)]
    psi = sum(
        (current - baseline) * math.log(current / baseline)
        for baseline, current in shares
    )
    expected = [
        ("amount", *counts, *pair, psi)
        for counts, pair in zip([(0, 3, 0), (7, 1, 0), (9, 0, 1)], shares)
    ]
    assert_same_rows(report.where("psi > 0"), expected)
    assert report.count() == 3 + 15 and psi == pytest.approx(1.488, abs=0.001)
