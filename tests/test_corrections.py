"""Upserts and incremental feature table refreshes must match a full rebuild."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from payroute import DEFAULTS
from payroute.operators.upkeep import MAX_RANGES, compute_covering_ranges
from payroute.plans import corrections
from payroute.plans.corrections import merge_attempt_updates, refresh_feature_table
from payroute.runtime import create_small_dataframe
from payroute.sources import keyed_table
from payroute.sources.keyed_table import VersionConflictError, KeyedTable
from payroute.sources.tables import ATTEMPTS, Table
from tests import brute_force, made_up
from tests.made_up import attempt, create_table_df
from tests.support import (
    assert_same_rows,
    configured,
    rows_of,
    corrupt_non_matching_files,
)

LOG = made_up.random_log(200, dirt=0.1)
UPDATES = made_up.random_updates(LOG, 120)

PAIRS = Table("pairs", {"key": "int", "value": "string"})


def write_update_tables(directory, updates, log=LOG) -> str:
    return made_up.write_tables(
        directory, payment_attempts=log, attempt_updates=updates
    )


def test_keyed_table_supports_upserts_deletes_and_time_travel(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "COMPACTION_INTERVAL", 2)
    table = KeyedTable(spark, str(tmp_path), PAIRS, ("key",))
    assert table.latest_version() == -1 and table.read().count() == 0

    table.commit(0, create_table_df(spark, [(1, "a"), (2, "b"), (3, "c")], PAIRS))
    table.commit(
        1,
        create_table_df(spark, [(1, "A"), (4, "d")], PAIRS),
        removed=create_table_df(spark, [(1, ""), (2, "")], PAIRS),
    )
    table.commit(
        1, create_table_df(spark, [(9, "a retry must not write again")], PAIRS)
    )
    table.commit(
        2,
        create_table_df(spark, [(2, "B")], PAIRS),
        removed=create_table_df(spark, [(4, "")], PAIRS),
    )
    table.commit(3, create_table_df(spark, [(3, None)], PAIRS))

    assert (tmp_path / "0000000002-full").exists()
    assert rows_of(table.read(1)) == [(1, "A"), (3, "c"), (4, "d")]
    assert rows_of(table.read()) == [(1, "A"), (2, "B"), (3, None)]
    assert (rows_of(table.written_in(2)), rows_of(table.removed_in(2))) == (
        [(2, "B")],
        [(4,)],
    )
    with pytest.raises(
        VersionConflictError, match="is from a batch job, not from a stream"
    ):
        replace(table, writer="a stream").commit(
            3, create_table_df(spark, [(5, "must not vanish")], PAIRS)
        )


def test_compaction_limits_directories_read_without_rewriting_large_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "COMPACTION_INTERVAL", 3)
    table_def = Table("places", {"key": "bigint", "place": "bigint"})
    table = KeyedTable(spark, str(tmp_path), table_def, ("key",), ("place", "place"))
    table.commit(0, spark.range(100_000).selectExpr("id AS key", "id AS place"))
    dir_counts = []
    for version in range(1, 14):
        table.commit(
            version,
            create_table_df(spark, [(0, -version)], table_def),
            removed=create_table_df(spark, [(0, 1 - version)], table_def),
        )
        dir_counts.append(
            len({Path(file).parent for file in table.read().inputFiles()})
        )
    assert (
        dir_counts == [2, 3, 2, 3, 4, 3, 4, 5, 2, 3, 4, 3, 4]
        and len(list(tmp_path.glob("*-full"))) == 1
    )
    assert rows_of(table.read(within=[(-12, 1), (7, 7)])) == [(1, 1), (7, 7)]
    assert rows_of(table.read().where("key = 0")) == [(0, -13)] and rows_of(
        table.read(8, [(-99, 0)])
    ) == [(0, -8)]


def test_covering_ranges_isolate_outliers(spark):
    def compute_ranges(values: list, margin: int = 0) -> list:
        return compute_covering_ranges(
            create_small_dataframe(spark, [(value,) for value in values], "id bigint"),
            "id",
            margin,
        )

    assert compute_ranges([]) == compute_ranges([None]) == []
    assert compute_ranges([3, *range(10**12, 10**12 + 500), 10**12 - 40], margin=1) == [
        (2, 4),
        (10**12 - 41, 10**12 - 39),
        (10**12 - 1, 10**12 + 500),
    ]
    sparse_ids = [-(2**63), 2**63 - 1, *((-3) ** power for power in range(39))]
    ranges = compute_ranges(sparse_ids)
    assert len(ranges) == MAX_RANGES and all(
        any(low <= value <= high for low, high in ranges) for value in sparse_ids
    )


def test_upsert_is_idempotent_and_independent_of_batching(spark, tmp_path):
    single_batch_rows = rows_of(
        merge_attempt_updates(spark, write_update_tables(tmp_path / "all", UPDATES))
    )
    for batch_id, batch in enumerate([UPDATES[70:], UPDATES[:90], UPDATES]):
        merged_df = merge_attempt_updates(
            spark,
            write_update_tables(tmp_path / f"batch{batch_id}", batch),
            f"{tmp_path}/out",
        )
    assert rows_of(merged_df) == single_batch_rows
    assert_same_rows(
        merged_df.select(*ATTEMPTS.columns), brute_force.apply_updates(LOG, UPDATES)
    )
    assert len(list(tmp_path.glob("out/attempts/*-*"))) == 3


def test_interrupted_upsert_is_not_visible_and_completes_on_rerun(spark, tmp_path):
    no_updates_dir = write_update_tables(tmp_path / "none", [])
    initial_rows = rows_of(
        merge_attempt_updates(spark, no_updates_dir, f"{tmp_path}/out")
    )
    made_up.write_parquet(
        tmp_path / "out/attempts/0000000001-changes/unfinished.parquet",
        ATTEMPTS,
        LOG[:5],
    )
    assert (
        rows_of(merge_attempt_updates(spark, no_updates_dir, f"{tmp_path}/out"))
        == initial_rows
    )

    merged_df = merge_attempt_updates(
        spark, write_update_tables(tmp_path / "all", UPDATES), f"{tmp_path}/out"
    )
    assert_same_rows(
        merged_df.select(*ATTEMPTS.columns), brute_force.apply_updates(LOG, UPDATES)
    )


@pytest.mark.parametrize(
    "settings", [DEFAULTS, replace(DEFAULTS, hot_key_min_rows=60)], ids=["plain", "hot"]
)
def test_incremental_refresh_matches_full_rebuild(spark, tmp_path, settings):
    applied_updates = []
    for batch_id, batch in enumerate([UPDATES[70:], UPDATES[:90], UPDATES]):
        applied_updates += batch
        data_dir = write_update_tables(tmp_path / f"batch{batch_id}", batch)
        refreshed_df = refresh_feature_table(
            spark, data_dir, f"{tmp_path}/out", settings
        )
        assert_same_rows(
            refreshed_df,
            brute_force.build_feature_rows(
                brute_force.apply_updates(LOG, applied_updates)
            ),
        )


def test_refresh_interrupted_after_upsert_recovers_and_rewrites_only_nearby_sessions(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    times = ["08:00:00", "08:15:00", "12:00:00", "12:09:00", "12:18:00", "20:00:00"]
    log = [attempt(tx_id, time) for tx_id, time in enumerate(times)]
    session_merging_attempt = attempt(9, "08:07:00")
    invalidated_attempt = log[3]._replace(success=None)
    updates = [
        (update_id, log[-1].tmsp, *row)
        for update_id, row in enumerate([session_merging_attempt, invalidated_attempt])
    ]
    data_dir = write_update_tables(tmp_path, updates, log)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(corrections, "sessions_near", raise_interrupted)
        refresh_feature_table(spark, data_dir, f"{tmp_path}/out")

    attempt_numbers_df = refresh_feature_table(
        spark, data_dir, f"{tmp_path}/out"
    ).select("tx_id", "attempt_number")
    assert_same_rows(
        attempt_numbers_df, [(0, 1), (9, 2), (1, 3), (2, 1), (4, 1), (5, 1)]
    )
    rewritten_df = spark.read.parquet(f"{tmp_path}/out/features/0000000001-changes")
    assert {row.tx_id for row in rewritten_df.collect()} == {0, 1, 2, 3, 4, 9}


def test_small_update_with_late_arriving_row_reads_only_affected_files(spark, tmp_path):
    log = [
        attempt(tx_id, str(datetime(2024, 1, 1) + timedelta(hours=tx_id)))
        for tx_id in range(800)
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        refresh_feature_table(
            spark, write_update_tables(tmp_path / "none", [], log), f"{tmp_path}/out"
        )
    cells = dict(
        spark.read.parquet(f"{tmp_path}/out/features/*-full")
        .select("tx_id", "first_cell")
        .collect()
    )
    assert corrupt_non_matching_files(tmp_path / "out/attempts", "tx_id", [3, 798]) == 6
    assert (
        corrupt_non_matching_files(
            tmp_path / "out/features", "first_cell", [cells[3], cells[798]]
        )
        == 6
    )

    backdated_attempt = log[798]._replace(tmsp=log[3].tmsp)
    updates = [
        (update_id, log[-1].tmsp, *row)
        for update_id, row in enumerate([log[3]._replace(success=1), backdated_attempt])
    ]
    refresh_feature_table(
        spark, write_update_tables(tmp_path / "late", updates, log), f"{tmp_path}/out"
    )
    changes_df = spark.read.parquet(f"{tmp_path}/out/features/*-changes").select(
        "tx_id", "attempt_number", "first_cell"
    )
    assert_same_rows(
        changes_df,
        [
            (3, None, cells[3]),
            (798, None, cells[798]),
            (3, 1, cells[3]),
            (798, 2, cells[3]),
        ],
    )
