"""Base class for streaming jobs, providing checkpointing and tables with one version per micro-batch."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from payroute.runtime import cached, staging_scope
from payroute.sources.keyed_table import VersionConflictError, KeyedTable
from payroute.sources.outputs import OutputFolder
from payroute.sources.tables import Table


class StreamJob(ABC):
    """A streaming job that maintains tables in ``out_dir``.

    On restart, Spark replays the last micro-batch with the same batch id. The nth micro-batch reads
    version n - 1 of each table and writes version n unless this query has already committed it, which
    gives exactly-once semantics. If another writer has modified the tables, or the tables or checkpoint
    were lost, the query fails before changing any table and the micro-batch stays unconsumed. There is
    no watermark, so late data is never dropped.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, out_dir: str):
        self.out = OutputFolder(spark, out_dir)
        self._tables: list[KeyedTable] = []

    def table(
        self,
        table_def: Table,
        *key_columns: str,
        reach: tuple[str, str] | tuple[()] = (),
        replaced_by: str | None = None,
    ) -> KeyedTable:
        folder = self.out.path(table_def.name)
        self._tables.append(
            KeyedTable(
                self.out.spark,
                folder,
                table_def,
                key_columns,
                reach,
                replaced_by=replaced_by,
            )
        )
        return self._tables[-1]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before ``process``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, version: int) -> None:
        """Commit the changes from ``batch_df`` as ``version`` of the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger a micro-batch every ``interval`` (e.g. "1 minute"). If omitted, process available data and stop."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._take_over_tables(batch_id + 1)
            # Materialize even if this version is already committed: Spark's state only advances once all rows are read.
            with staging_scope(), cached(batch_df, fill=True) as cached_df:
                self.process(cached_df, batch_id + 1)

        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        triggered_writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return triggered_writer.start(
            checkpointLocation=self.out.path("stream_checkpoint")
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the ``result``."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _take_over_tables(self, version: int) -> None:
        """Set the running query as each table's writer and validate the table's version history."""
        query_id = self.out.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        for table in self._tables:
            table.writer = f"stream {query_id}"
            if (
                not table.has_written(version)
                and version > 1
                and not table.has_written(version - 1)
            ):
                raise VersionConflictError(
                    f"{table.folder} lacks version {version - 1}, which this stream has written"
                )
