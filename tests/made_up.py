"""Small input tables for the tests. All rows are synthetic, and some are deliberately corrupted."""

from __future__ import annotations

import random
from collections import namedtuple
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from payroute import DEFAULTS
from payroute.runtime import create_small_dataframe
from payroute.sources.tables import ATTEMPTS, Table
from tests.support import INPUT_TABLES

Attempt = namedtuple("Attempt", ATTEMPTS.columns)

FEE_ROWS = [
    ("Moneycard", 0, 5.0, 2.0),
    ("Goldcard", 1, 10.0, 5.0),
    ("UK_Card", 2, 3.0, 1.0),
    ("Simplecard", 3, 1.0, 0.5),
]

DIRTY_STRINGS = ["", " ", "NA", "null", "germany", "Germany ", "Österreich"]
DIRTY_STRINGS += ['a;"b"', "a\nb", "a\r\nb", "a\rb", "it's \\ ${x}"]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "array<double>": pa.list_(pa.float64()),
}


def attempt(
    tx_id: int, time: str, psp: str = "UK_Card", success: int = 0, **overrides
) -> Attempt:
    """Build an attempt, by default 100 euros from Germany by Visa. The date in ``time`` defaults to a Monday."""
    tmsp = datetime.fromisoformat(time if " " in time else f"2024-02-05 {time}")
    if isinstance(overrides.get("amount"), str | int):
        overrides["amount"] = Decimal(overrides["amount"]).quantize(Decimal("0.01"))
    return Attempt(
        tx_id, tmsp, "Germany", Decimal("100.00"), success, psp, 0, "Visa"
    )._replace(**overrides)


def create_table_df(
    spark: SparkSession, rows: Iterable[Sequence], table: Table = ATTEMPTS
) -> DataFrame:
    return create_small_dataframe(spark, rows, table.ddl)


def write_parquet(path: Path, table: Table, rows: Iterable[Sequence]) -> None:
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in table.types.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(table.columns, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(output_dir: Path, **rows_by_table: Sequence[Sequence]) -> str:
    """Write all input tables. Unspecified tables are empty, except for the fees and the model, which have defaults."""
    table_rows = {
        "provider_fees": FEE_ROWS,
        "model_nodes": random_model(),
        **rows_by_table,
    }
    for table in INPUT_TABLES:
        write_parquet(
            output_dir / table.file_name, table, table_rows.get(table.name, [])
        )
    return str(output_dir)


def constant_model(probs: dict[str, float]) -> list[tuple]:
    return [
        (psp, fold, 1, None, None, 10, 5, 0.5, prob)
        for psp, prob in probs.items()
        for fold in range(-1, 5)
    ]


def random_model(seed: int = 1) -> list[tuple]:
    """Generate unbalanced trees over all features, with scores rounded coarsely enough to produce ties."""
    rng = random.Random(seed)
    thresholds = {
        "amount": [49.9, 100.0, 150.25],
        "hour": [2, 12.5],
        "day_of_month": [15.5],
        "day_of_week": [0.5, 5.5],
    }
    rows = []
    for psp in DEFAULTS.providers:
        for fold in range(-1, 5):
            queue = [1]
            for node_no in queue:
                feature = (
                    rng.choice(DEFAULTS.features)
                    if node_no < 40 and rng.random() < 0.75
                    else None
                )
                threshold = (
                    float(rng.choice(thresholds.get(feature, [0.5, 0.5, 1.5])))
                    if feature
                    else None
                )
                queue += [2 * node_no, 2 * node_no + 1] if feature else []
                score_and_prob = round(rng.random(), 1), round(rng.random() / 2, 6)
                rows.append(
                    (
                        psp,
                        fold,
                        node_no,
                        feature,
                        threshold,
                        4000 // node_no,
                        1000 // node_no,
                        *score_and_prob,
                    )
                )
    return rows


def random_log(n_purchases: int, seed: int = 1, dirt: float = 0.0) -> list[Attempt]:
    """Generate purchases with retries, spanning a DST transition and a month boundary.

    About a third share one hot key (amount, country and card). ``dirt`` sets the rate of corrupt and duplicate rows.
    """
    rng = random.Random(seed)
    rows = []
    for _ in range(n_purchases):
        time = datetime(2024, 3, 29) + timedelta(seconds=rng.randrange(4 * 86400))
        amount = Decimal(rng.randrange(-500, 40000)).scaleb(-2)
        country = rng.choice(DEFAULTS.countries)
        card = rng.choice(DEFAULTS.cards)
        if rng.random() < 1 / 3:
            time = datetime(2024, 3, 31) + timedelta(
                seconds=rng.randrange(n_purchases * 150)
            )
            amount = Decimal("49.90")
            country = "Germany"
            card = "Master"
        for _ in range(rng.choice([1, 1, 1, 2, 2, 3, 5, 13])):
            psp = rng.choice(DEFAULTS.providers)
            secured = int(rng.random() < 0.3)
            success_prob = (
                0.05
                + 0.3 * secured
                + 0.35 * ((amount < 150) == (psp in ("UK_Card", "Goldcard")))
            )
            success = int(rng.random() < success_prob)
            rows.append(
                Attempt(
                    10**10 + 3 * len(rows),
                    time,
                    country,
                    amount,
                    success,
                    psp,
                    secured,
                    card,
                )
            )
            time += timedelta(
                seconds=rng.choice([0, 0.25, 20, 20, 45, 45, 90, 600, 600.000001])
            )
    rows = [_corrupt_row(row, rng) if rng.random() < dirt else row for row in rows]
    rows += [row for row in rows if rng.random() < dirt / 2]
    rows += [
        row._replace(tx_id=row.tx_id + 1) for row in rows if rng.random() < dirt / 4
    ]
    rng.shuffle(rows)
    return rows


def _corrupt_row(row: Attempt, rng: random.Random) -> Attempt:
    column = rng.choice(Attempt._fields[1:])
    bad_values = {
        "tmsp": [],
        "amount": [Decimal("0.00")],
        "success": [2, -1],
        "secured_3d": [7],
    }.get(column, DIRTY_STRINGS)
    return row._replace(**{column: rng.choice([None, *bad_values])})


def random_updates(log: Sequence[Attempt], n: int, seed: int = 1) -> list[tuple]:
    """Generate upserts that move, repair or corrupt attempts, or insert new attempts into existing sessions.

    Some updates are duplicated or tie on ``received_at``.
    """
    rng = random.Random(seed)
    targets = rng.sample(list(log), n // 2)
    rows = []
    for update_id in rng.sample(range(10 * n), n):
        row = rng.choice(targets)
        updated_row = rng.choice(
            [row._replace(success=1), rng.choice(log), _corrupt_row(row, rng), row]
        )
        received_at = datetime(2024, 4, 5, rng.randrange(3))
        rows.append(
            (
                update_id,
                received_at,
                row.tx_id + rng.choice([0, 0, 10**9]),
                *updated_row[1:],
            )
        )
    return rows + rows[::9]


def requests_from_log(log: Sequence[Attempt]) -> list[tuple]:
    bad_times = [
        "",
        "31.02.2024 10:00:00",
        "1.2.2024 10:00:00",
        "01.02.2024 24:00:00",
        "01.02.2024 10:00:60",
    ]
    bad_times += [
        "2024-02-01 10:00:00",
        " 01.02.2024 10:00:00",
        "01.02.2024 10:00:00\n",
        "01.02.2024\t10:00:00",
    ]
    rows = [
        (
            row.tx_id,
            row.tmsp
            and row.tmsp.strftime(f"%d.%m.%Y{' ' * (1 + row.tx_id % 4)}%H:%M:%S"),
        )
        + (row.country, row.amount, row.secured_3d, row.card)
        for row in log
    ]
    return rows + [
        (i, text, "Germany", Decimal("10.00"), 0, "Visa")
        for i, text in enumerate(bad_times, 100)
    ]


def export_lines() -> list[tuple]:
    valid_row = [
        "7",
        "2024-03-31 02:30:00",
        "Germany",
        "-12,5",
        "1",
        "UK_Card",
        "0",
        " Visa",
    ]
    variants = {
        0: ["", "-1", "1" * 18, "1" * 19, "٣", "1 "],
        1: [
            "",
            "2024-02-30 10:00:00",
            "2024-2-1 10:00:00",
            "2024-02-01 24:00:00",
            "2024-02-01T10:00:00",
        ],
        2: ["", '"Germany"'],
        3: ["", "12", "12,", "12.50", "1,234", "9" * 10, "9" * 11, "+1", "1e2"],
        4: ["", "2", "yes", "01"],
        6: ["", "-1"],
    }
    lines = [
        ";".join([*valid_row[:i], text, *valid_row[i + 1 :]])
        for i, texts in variants.items()
        for text in texts
    ]
    lines += [";".join(valid_row)] * 2 + [
        ";".join(valid_row[:7]),
        ";".join(valid_row) + ";",
        "x;y;;z;;;;",
        "\t",
    ]
    lines += [None, "", "   ", ";tmsp;country;amount;success;PSP;3D_secured;card"]
    return [(f"export {i % 2}+.csv", line) for i, line in enumerate(lines)]


def random_trials(seed: int = 1) -> list[tuple]:
    rng = random.Random(seed)
    nan, inf = float("nan"), float("inf")
    invalid_aucs = [
        None,
        [],
        [0.7] * 4,
        [0.7] * 6,
        [0.9] * 4 + [None],
        [0.9] * 4 + [nan],
        [0.9] * 3 + [inf, -inf],
    ]
    valid_aucs = [[0.625] * 5] + [
        [round(rng.uniform(0.6, 0.66), 3) for _ in range(5)] for _ in range(8)
    ]
    rows = []
    for run_id, psp in [
        (1, "UK_Card"),
        (1, "Trial/Card=2"),
        (1, ""),
        (1, "007"),
        (2, "UK_Card"),
        (3, "UK_Card"),
    ]:
        for params in rng.choices([*DEFAULTS.grid, (9, 20, 50)], k=60):
            aucs = rng.choice(
                invalid_aucs if run_id == 3 or rng.random() < 0.2 else valid_aucs
            )
            class_weight = rng.choice(["balanced"] * 5 + ["none"])
            train_auc = rng.choice([0.7, 0.68, None, nan])
            n_leaves = rng.randint(4, 6)
            depth = rng.randint(2, 3)
            rows.append(
                (
                    len(rows) * 1000,
                    run_id,
                    psp,
                    *params,
                    class_weight,
                    aucs,
                    train_auc,
                    n_leaves,
                    depth,
                )
            )
    return rows


def dirty_tables() -> dict[str, list]:
    log = random_log(400, dirt=0.15)
    # Different (country, card) pairs that concatenate to the same transaction key.
    log += [
        attempt(1, "10:00:00", country="A_B", card="C"),
        attempt(2, "10:01:00", country="A", card="B_C"),
    ]
    return {
        "payment_attempts": log,
        "attempt_updates": random_updates(log, 150),
        "attempt_lines": export_lines(),
        "checkout_requests": requests_from_log(log),
        "tuning_trials": random_trials(),
    }
