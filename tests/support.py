"""Helpers to find the sample tables, run SQL on them and compare results regardless of row order."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from payroute import DEFAULTS
from payroute.sources.tables import (
    ATTEMPTS,
    EXPORT_LINES,
    FEES,
    MODEL_NODES,
    REQUESTS,
    TRIALS,
    UPDATES,
)

INPUT_TABLES = (ATTEMPTS, UPDATES, EXPORT_LINES, REQUESTS, TRIALS, FEES, MODEL_NODES)


def sample_dir(scale: str = "sf0.001") -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def corrupt_non_matching_files(
    table_dir: Path, column: str, keys: Iterable[int]
) -> int:
    """Corrupt the data pages of every Parquet file whose min/max range for ``column`` contains none of ``keys``.

    Footer statistics stay readable, so a job fails if and only if it does not skip these files.
    Return the number of corrupted files.
    """
    n_corrupted = 0
    for file in table_dir.rglob("part-*.parquet"):
        values = pq.read_table(file, columns=[column])[column].to_pylist()
        if values and not any(min(values) <= key <= max(values) for key in keys):
            content = file.read_bytes()
            footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
            file.write_bytes(
                content[:4].ljust(len(content) - len(footer), b"\xff") + footer
            )
            file.with_name(f".{file.name}.crc").unlink()
            n_corrupted += 1
    return n_corrupted


@contextmanager
def configured(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of shuffle records its Spark jobs write."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = {
        stage
        for job in jobs
        for stage in job.stageIds
        if sc.statusTracker().getStageInfo(stage)
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
    )


def features_and_labels(features: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return (
        features[DEFAULTS.features].to_numpy(dtype=float),
        features["success"].to_numpy(),
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in an in-process DuckDB with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            path = Path(data_dir, table.file_name)
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table.name)
        return conn.sql(sql).to_arrow_table()


def rows_of(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(map(tuple, table), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point noise cannot reorder rows with distinct keys."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual = rows_of(actual)
    expected = rows_of(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        matches = (
            (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                if type(a) is type(b) is float
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"{actual_row} instead of {expected_row}"
