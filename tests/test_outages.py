"""Test provider outage detection on a synthetic log small enough to verify by hand."""

from __future__ import annotations

from datetime import datetime

from payroute.plans.oversight import detect_provider_outages
from tests import made_up
from tests.made_up import attempt
from tests.support import assert_same_rows


def test_detected_outages_match_hand_computed_values(spark, tmp_path, caplog):
    # Ten purchases fail before midnight. After midnight, one fails again and one succeeds with another provider.
    log = [attempt(tx_id, "2024-03-30 23:59:00", amount=tx_id) for tx_id in range(10)]
    log += [
        attempt(10, "2024-03-31 00:01:00", amount=0),
        attempt(11, "2024-03-31 00:01:00", "Trialcard", 1, amount=1),
    ]
    # An hour without traffic is followed by the hour that DST skips, then by one with exactly half its expected successes.
    log += [
        attempt(20 + k, "2024-03-31 02:30:00", success=int(k == 0), amount=20 + k)
        for k in range(5)
    ]
    log += [
        attempt(30 + k, "2024-03-31 04:00:00", success=int(k == 0), amount=30 + k)
        for k in range(4)
    ]
    log += [attempt(40, "2024-03-31 05:59:59.9")] * 2 + [
        attempt(50, "2024-03-31 05:00:00", "Goldcard")
    ]
    model = made_up.constant_model({"UK_Card": 0.5, "Goldcard": 1.0})
    data_dir = made_up.write_tables(tmp_path, payment_attempts=log, model_nodes=model)

    five_am = datetime(2024, 3, 31, 5)
    outages = [
        (
            "UK_Card",
            datetime(2024, 3, 30, 23),
            datetime(2024, 3, 31, 2),
            3,
            16,
            1,
            8.0,
            3.5,
            True,
            14,
            13,
        ),
        ("Goldcard", five_am, five_am, 1, 1, 0, 1.0, None, True, 1, 1),
    ]
    non_significant_period = (
        "UK_Card",
        five_am,
        five_am,
        1,
        2,
        0,
        1.0,
        2**0.5,
        False,
        1,
        1,
    )
    assert_same_rows(
        detect_provider_outages(spark, data_dir, f"{tmp_path}/out"),
        [*outages, non_significant_period],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/incidents"),
        [(*row, "error") for row in outages],
    )
    assert "provider outages: 2" in caplog.text
