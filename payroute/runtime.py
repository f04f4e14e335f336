"""Spark session utilities for shared storage, caching and bounded collects."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Options for sessions created by this library. They do not affect results. The codegen
# options let the many similar training passes reuse compiled classes.
SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_STAGED_IN_SCOPE: ContextVar[list[StagedTable]] = ContextVar("staged_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="payroute-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``, since PySpark has no file system API."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


class StagedTable:
    """A DataFrame materialized once as Parquet in a new subfolder of the shared folder.

    The data survives executor loss and is deleted on application exit. Spark reads batches of thousands of rows
    regardless of row size, but a batch never spans row groups, so set ``rows_per_group`` to cap it for very large rows.
    """

    def __init__(self, df: DataFrame, rows_per_group: int | None = None):
        spark = df.sparkSession
        self._folder = f"{get_shared_folder(spark)}/staged-{uuid.uuid4().hex}"
        self._schema = df.schema
        options = (
            {"parquet.block.row.count.limit": rows_per_group} if rows_per_group else {}
        )
        df.write.options(**options).parquet(self._folder)
        self.rows = self.read(spark)
        self._file_system, self._path = resolve_hadoop_path(spark, self._folder)
        self._file_system.deleteOnExit(self._path)
        _STAGED_IN_SCOPE.get([]).append(self)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self._schema).parquet(self._folder)

    def discard(self) -> None:
        """Delete this table's staging folder immediately."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` to a staging table and read it back.

    This truncates its lineage and gives Spark size statistics. A join can then broadcast it if it is small,
    or otherwise apply skew join optimization, which is not possible directly on top of an aggregate.
    """
    return StagedTable(df).rows


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete the tables staged within a ``with`` block on exit. Tables staged by unrelated threads are unaffected."""
    staged_tables = []
    token = _STAGED_IN_SCOPE.set(staged_tables)
    try:
        yield
    finally:
        _STAGED_IN_SCOPE.reset(token)
        for table in staged_tables:
            table.discard()


@contextmanager
def cached(df: DataFrame, fill: bool = False) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Lineage is preserved, so lost partitions can be recomputed.

    Set ``fill`` to materialize the cache eagerly, so that concurrent readers do not each compute it.
    """
    df.persist()
    try:
        if fill:
            df.count()
        yield df
    finally:
        df.unpersist()


def clone_session(spark: SparkSession, options: Mapping[str, str]) -> SparkSession:
    """Create a session with the caches and config of ``spark``, applying ``options`` to the new session only."""
    new_session = spark.newSession()
    # With artifact isolation, the session would start its own Python workers and recompile generated code.
    target_conf = {
        **spark.conf.getAll,
        "spark.sql.artifact.isolation.enabled": "false",
        **options,
    }
    for key, value in target_conf.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


def with_options(df: DataFrame, options: Mapping[str, str]) -> DataFrame:
    """Rebind ``df`` to a session from ``clone_session``, so that all downstream queries run with ``options``."""
    spark = df.sparkSession
    view = f"payroute_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return clone_session(spark, options).table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


def with_static_planning(df: DataFrame, n_partitions: int) -> DataFrame:
    """Rebind ``df`` to a session with AQE disabled, so that each query is planned once and runs as a single job.

    Useful for a long series of small queries with known sizes.
    """
    return with_options(
        df,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(n_partitions),
        },
    )


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` instead of truncating if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{description} has more than {max_rows:,} rows")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a small list of tuples, using Arrow to avoid a Python stage in downstream queries."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by(df: DataFrame, column: str, min_tasks: int) -> DataFrame:
    """Repartition ``df`` by ``column`` into at least ``min_tasks`` partitions, or let Spark decide if they fit in one wave.

    By default, Spark sizes tasks by compressed bytes and never exceeds the configured number of shuffle partitions.
    """
    n_slots = min(
        df.sparkSession.sparkContext.defaultParallelism,
        get_shuffle_partitions(df.sparkSession),
    )
    return (
        df.repartition(-(-min_tasks // n_slots) * n_slots, column)
        if min_tasks > n_slots
        else df.repartition(column)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> tuple:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return tuple(future.result() for future in futures)
