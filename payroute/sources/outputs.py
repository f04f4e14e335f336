"""The output folder for a job's Parquet tables and CSV exports."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from payroute.runtime import get_shared_folder, create_small_dataframe
from payroute.sources.folders import (
    claim_output_folder,
    has_success_marker,
    create_folder_writer,
)
from payroute.sources.spreadsheet import write_csv

logger = logging.getLogger(__name__)

# A DataFrame to write, or a factory that builds it. The factory is not called if existing output is reused.
DataFrameOrFactory = DataFrame | Callable[[], DataFrame]


@dataclass(frozen=True)
class OutputFolder:
    """Writes each output to its own named subfolder, leaving the rest of ``root`` untouched.

    A rerun moves the previous run's outputs to ``_superseded``. With ``resume``, completed outputs are reused instead.
    """

    spark: SparkSession
    root: str
    resume: bool = False

    @classmethod
    def for_job(
        cls,
        spark: SparkSession,
        job_name: str,
        out_dir: str | None,
        resume: bool = False,
    ) -> OutputFolder:
        """Return an output folder at ``out_dir``, defaulting to a new folder in the cluster's shared storage."""
        root = out_dir or f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
        logger.info("%s writes to %s", job_name, root)
        return cls(spark, root, resume)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def subfolder(self, name: str) -> OutputFolder:
        return replace(self, root=self.path(name))

    def pin(self, inputs: dict) -> None:
        """Record the job's inputs and settings. Raise if resuming a run that was started with different ones."""
        inputs_json = json.dumps(inputs, sort_keys=True)
        (stored_json,) = self.table(
            "inputs",
            lambda: create_small_dataframe(
                self.spark, [(inputs_json,)], "inputs string"
            ),
        ).first()
        if stored_json != inputs_json:
            raise ValueError(
                f"{self.root} holds a run with other inputs or settings; use a new folder"
            )

    def table(
        self, name: str, source: DataFrameOrFactory, split_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table partitioned by ``split_by`` and read it back, which also truncates its lineage."""
        if self._is_kept(name):
            return self.spark.read.parquet(self.path(name))
        df = _resolve_dataframe(source)
        claim_output_folder(self.spark, self.path(name))
        create_folder_writer(df, self.path(name)).partitionBy(*split_by).save()
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def sheet(
        self, name: str, source: DataFrameOrFactory, split_by: Sequence[str] = ()
    ) -> None:
        """Write spreadsheet-compatible CSV files."""
        if not self._is_kept(name):
            write_csv(_resolve_dataframe(source), self.path(name), split_by)

    def problems(
        self,
        name: str,
        issues_df: DataFrame,
        message_template: str,
        level: int = logging.WARNING,
        **aggregates: str,
    ) -> None:
        """Write all issues to a table with a ``severity`` column. If there are any, log a summary and the path.

        ``message_template`` is formatted with the issue count ``n`` and the results of the SQL ``aggregates``.
        """
        report_df = self.table(
            name,
            issues_df.withColumn("severity", lit(logging.getLevelName(level).lower())),
        )
        metrics = report_df.selectExpr(
            "count(*) AS n",
            *(f"{expr} AS {alias}" for alias, expr in aggregates.items()),
        ).first()
        if metrics.n:
            logger.log(
                level,
                "%s; see %s",
                message_template.format(**metrics.asDict()),
                self.path(name),
            )

    def _is_kept(self, name: str) -> bool:
        return self.resume and has_success_marker(self.spark, self.path(name))


def _resolve_dataframe(source: DataFrameOrFactory) -> DataFrame:
    return source if isinstance(source, DataFrame) else source()
