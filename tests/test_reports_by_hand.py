"""Check the descriptive reports against hand-computed values for an eight-row synthetic log."""

from __future__ import annotations

from datetime import datetime

import pytest

from payroute import DEFAULTS
from payroute.plans.catalog import discover_batch_jobs
from tests import made_up
from tests.made_up import attempt
from tests.support import assert_same_rows

LOG = [
    # On Monday, a purchase succeeds on the third attempt after switching providers.
    attempt(1, "06:00:00"),
    attempt(2, "06:05:00"),
    attempt(3, "06:10:00", "Goldcard", 1, secured_3d=1),
    # On Saturday, one purchase succeeds on the first attempt, and another's only attempt is duplicated.
    attempt(
        4,
        "2024-02-10 12:00:00",
        success=1,
        amount=50,
        country="Austria",
        card="Master",
        secured_3d=1,
    ),
    *[attempt(5, "2024-02-10 18:00:00", "Goldcard", amount=200, card="Master")] * 2,
    # One second short of six days after the first attempt, an invalid attempt is logged under two IDs.
    *(
        attempt(tx_id, "2024-02-11 05:59:59", "Simplecard", 2, amount=300, card=None)
        for tx_id in (7, 8)
    ),
]
# The policy always selects Goldcard, and succeeds unless the log shows that Goldcard failed.
MODEL = made_up.constant_model({"Goldcard": 1.0})

EXPECTED_PROVIDER_MIX = {
    ("logged", "1"): {"UK_Card": (2, 2 / 3), "Goldcard": (1, 1 / 3)},
    ("logged", "2"): {"UK_Card": (1, 0.5), "Goldcard": (1, 0.5)},
    ("logged", "3+"): {"Goldcard": (1, 1.0)},
    ("policy", "1"): {"Goldcard": (3, 1.0)},
    ("policy", "2"): {"Goldcard": (1, 1.0)},
    ("policy", "3+"): {},
}

EXPECTED_REPORTS = {
    "profile_attempt_log": [
        (
            8,
            8,
            datetime(2024, 2, 5, 6),
            datetime(2024, 2, 11, 5, 59, 59),
            5,
            1,
            2,
            2,
            3,
            1,
            2,
            1 / 3,
            2 / 3,
        )
    ],
    "category_frequencies": [
        *[("country", "Germany", 7, 2), ("country", "Austria", 1, 2)],
        *[
            ("psp", "UK_Card", 3, 3),
            ("psp", "Goldcard", 3, 3),
            ("psp", "Simplecard", 2, 3),
        ],
        *[("card", "Visa", 3, 2), ("card", "Master", 3, 2)],
        *[("success", "0", 4, 3), ("success", "1", 2, 3), ("success", "2", 2, 3)],
        *[("secured_3d", "0", 6, 2), ("secured_3d", "1", 2, 2)],
    ],
    "amount_summary": [(8, 50, 300, 150.0, 168.75, (64_687.5 / 7) ** 0.5)],
    "success_rate_report": [
        *[("psp", "UK_Card", 3, 1, 1 / 3, 1), ("psp", "Goldcard", 3, 1, 1 / 3, 1)],
        *[("country", "Austria", 1, 1, 1.0, 1), ("country", "Germany", 5, 1, 0.2, 2)],
        *[("card", "Visa", 3, 1, 1 / 3, 1), ("card", "Master", 3, 1, 1 / 3, 1)],
        *[("secured_3d", "1", 2, 2, 1.0, 1), ("secured_3d", "0", 4, 0, 0.0, 2)],
        *[
            ("hour", "12", 1, 1, 1.0, 1),
            ("hour", "6", 3, 1, 1 / 3, 2),
            ("hour", "18", 2, 0, 0.0, 3),
        ],
        *[
            ("day_of_week", "Monday", 3, 1, 1 / 3, 1),
            ("day_of_week", "Saturday", 3, 1, 1 / 3, 1),
        ],
        *[("is_weekend", "0", 3, 1, 1 / 3, 1), ("is_weekend", "1", 3, 1, 1 / 3, 1)],
    ],
    "success_interactions": [
        *[
            ("UK_Card", "secured_3d", "0", 2, 0, 0.0),
            ("UK_Card", "secured_3d", "1", 1, 1, 1.0),
        ],
        *[
            ("UK_Card", "card", "Visa", 2, 0, 0.0),
            ("UK_Card", "card", "Master", 1, 1, 1.0),
        ],
        *[
            ("UK_Card", "country", "Germany", 2, 0, 0.0),
            ("UK_Card", "country", "Austria", 1, 1, 1.0),
        ],
        *[
            ("Goldcard", "secured_3d", "0", 2, 0, 0.0),
            ("Goldcard", "secured_3d", "1", 1, 1, 1.0),
        ],
        *[
            ("Goldcard", "card", "Visa", 1, 1, 1.0),
            ("Goldcard", "card", "Master", 2, 0, 0.0),
        ],
        ("Goldcard", "country", "Germany", 3, 1, 1 / 3),
    ],
    "success_pivot": [
        ("UK_Card", 0.0, 1.0, None, 1.0, 0.0, 1.0, 0.0, None),
        ("Goldcard", 0.0, 1.0, None, 0.0, 1.0, None, 1 / 3, None),
    ],
    "provider_means": [
        ("Goldcard", 3, 500 / 3, 1 / 3, 1, 1),
        ("UK_Card", 3, 250 / 3, 1 / 3, 2, 1),
    ],
    "session_length_distribution": [(1, 1, 1 / 3), (2, 1, 1 / 3), (3, 1, 1 / 3)],
    "success_by_attempt_number": [(1, 3, 1, 1 / 3), (2, 2, 0, 0.0), (3, 1, 1, 1.0)],
    "provider_switch_rate": [(True, 1, 0.5), (False, 1, 0.5)],
    "class_weights": [
        (psp, *weight)
        for psp in ("UK_Card", "Goldcard")
        for weight in [(0, 2, 0.75), (1, 1, 1.5)]
    ],
    "policy_attempt_distribution": [
        *(("logged", n, 1) for n in (1, 2, 3)),
        ("policy", 1, 2),
        ("policy", 2, 1),
    ],
    "outcome_coverage": [("log", 2, 0.5), ("model", 2, 0.5)],
    "provider_mix": [
        (*group_key, psp, *EXPECTED_PROVIDER_MIX[group_key].get(psp, (0, 0.0)))
        for group_key in EXPECTED_PROVIDER_MIX
        for psp in DEFAULTS.providers
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("by_hand"), payment_attempts=LOG, model_nodes=MODEL
    )


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_matches_hand_computed_values(spark, data_dir, name):
    assert_same_rows(
        discover_batch_jobs()[name](spark, data_dir), EXPECTED_REPORTS[name]
    )


def test_left_and_right_closed_time_periods_differ_at_boundary_hours(spark, data_dir):
    periods_df = discover_batch_jobs()["calendar_features"](spark, data_dir).select(
        "hour", "time_period", "time_period_left"
    )
    boundary_rows = [
        (6, "night", "morning"),
        (12, "morning", "afternoon"),
        (18, "afternoon", "evening"),
    ]
    assert_same_rows(periods_df.distinct(), [(5, "night", "night"), *boundary_rows])
