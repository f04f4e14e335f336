"""Test that training and the study avoid unnecessary work over the full attempts dataset."""

from __future__ import annotations

import tracemalloc
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from payroute import DEFAULTS, TreeLimits
from payroute.operators.sampling import FoldAssignment
from payroute.plans import study, training, tree_fitting
from payroute.trees import blocks

STUMP_SETTINGS = replace(
    DEFAULTS,
    max_depths=(1,),
    min_leaf_sizes=(10,),
    min_split_sizes=(30,),
    default_limits=TreeLimits(1, 10, 30),
    provider_limits=(),
)


def test_fold_planning_scans_input_exactly_twice(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    session_exprs = (
        "string(id) AS transaction_key",
        "TIMESTAMP_NTZ '2024-02-05 10:00:00' AS first_ts",
    )
    counts_df = spark.range(100).selectExpr(
        "'P' AS psp", *session_exprs, "2L AS n_rows", "id % 2 AS n_success"
    )
    folds = FoldAssignment.plan(
        counts_df.mapInArrow(
            count_rows_read, counts_df.schema.toDDL().replace(" NOT NULL", "")
        )
    )
    assert rows_read.value == 200
    assert {row.fold for row in folds.assign(counts_df).collect()} == set(
        range(DEFAULTS.n_folds)
    )


def test_study_passes_test_set_size_estimate_to_replay(spark, dirty_dir, monkeypatch):
    row_counts = []

    def record_counts_and_interrupt(output_folder, sessions, router):
        row_counts.extend([sessions.estimated_rows, sessions.attempts().count()])
        raise InterruptedError

    monkeypatch.setattr(study, "_evaluate", record_counts_and_interrupt)
    for report in (
        "write_profile",
        "write_rate_reports",
        "write_descriptive_tables",
        "_describe_tuning",
    ):
        monkeypatch.setattr(study, report, lambda *_: None)
    with pytest.raises(InterruptedError):
        study.run_routing_study(
            spark,
            dirty_dir,
            settings=replace(STUMP_SETTINGS, compiled_retries_min_rows=1),
        )
    estimated, actual = row_counts
    assert actual / 2 < estimated < actual * 2


def test_cross_validation_skips_session_level_columns(spark, dirty_dir, tmp_path):
    assert (
        tree_fitting.out_of_fold_scores(spark, dirty_dir, str(tmp_path), STUMP_SETTINGS)
        .where("score > 0")
        .count()
    )
    assert not {"any_success", "previous"} & set(
        spark.read.parquet(f"{tmp_path}/session_attempts").columns
    )


def test_calibration_comparison_loads_one_block_at_a_time(
    spark, dirty_dir, blocks_one_by_one
):
    metrics_df = training.holdout_metrics(spark, dirty_dir, settings=STUMP_SETTINGS)
    assert metrics_df.where("auc IS NOT NULL").count() == 2 * len(DEFAULTS.providers)


def test_packing_releases_rows_of_flushed_blocks():
    row_ids = np.arange(10_000)
    batch = pa.record_batch(
        [row_ids % 4, row_ids % 5, row_ids % 2, *[row_ids % 24] * 22],
        names=list(map(str, range(25))),
    )
    assert len(list(blocks.pack(iter([batch])))) == 4
    tracemalloc.start()
    try:
        n_blocks = sum(1 for _ in blocks.pack(iter([batch] * 60)))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    unpacked_block_bytes = blocks.BLOCK_ROWS * 24 * 8
    assert n_blocks == 12 and peak_bytes < 7 * unpacked_block_bytes


def generate_training_batches(
    n_providers: int, n_batches: int
) -> Iterator[pa.RecordBatch]:
    """Yield training batches with the row ID as the first feature and all other columns derived from it."""
    for offset in range(0, n_batches * 10_000, 10_000):
        row_ids = np.arange(offset, offset + 10_000)
        columns = [
            row_ids % n_providers,
            row_ids % 7,
            row_ids % 3 % 2,
            row_ids,
            *[row_ids % 24] * 21,
        ]
        yield pa.record_batch(columns, names=list(map(str, range(25))))


def test_packing_many_providers_uses_bounded_memory():
    def measure_peak_memory(n_batches: int) -> int:
        tracemalloc.start()
        try:
            assert (
                sum(1 for _ in blocks.pack(generate_training_batches(100, n_batches)))
                >= 100
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert len(list(blocks.pack(generate_training_batches(100, 1)))) == 100
    assert measure_peak_memory(90) < 1.1 * measure_peak_memory(30)


def test_early_block_flush_does_not_drop_or_duplicate_rows():
    packed_row_ids = []
    for block in blocks._unpack(blocks.pack(generate_training_batches(100, 40))):
        row_ids, *other_features = (
            values.take(ranks)
            for values, ranks in zip(block.values, block.ranks, strict=True)
        )
        assert (row_ids % 100 == block.provider).all() and np.array_equal(
            other_features, [row_ids % 24] * 21
        )
        assert np.array_equal(block.fold, row_ids % 7) and np.array_equal(
            block.success, row_ids % 3 % 2
        )
        packed_row_ids.append(row_ids)
    assert len(packed_row_ids) > 100 and np.array_equal(
        np.sort(np.concatenate(packed_row_ids)), np.arange(400_000)
    )
