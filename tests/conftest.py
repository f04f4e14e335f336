from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from payroute.runtime import SESSION_OPTIONS
from payroute.trees import blocks
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a SparkSession in a time zone with daylight saving to expose time-zone-dependent behavior."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=SESSION_OPTIONS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .config("spark.checkpoint.dir", str(tmp_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory) -> str:
    """Write small versions of all input tables with many edge-case rows."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("dirty"), **made_up.dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write the fee and model tables, leaving all other input tables empty."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def blocks_one_by_one(monkeypatch) -> None:
    """Make training fail if a task receives more than one row block in a single batch."""
    original_unpack = blocks._unpack

    def unpack_with_size_check(batches):
        for batch in batches:
            if batch.num_rows > 1:
                raise MemoryError(f"{batch.num_rows} blocks at once")
            yield from original_unpack([batch])

    monkeypatch.setattr(blocks, "_unpack", unpack_with_size_check)
