"""Upserts on plain Parquet.

A table is a folder of numbered versions. A "full" version is a snapshot of all rows; a "changes" version is a
delta of upserted rows and tombstones for deleted keys. Write cost is proportional to the change, and committed
versions are immutable, so the latest one stays readable after a crash. Only one writer at a time is supported.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from payroute.runtime import create_small_dataframe
from payroute.sieve import prefilter_by_keys
from payroute.sources.folders import (
    list_folder,
    has_success_marker,
    read_text_file,
    get_size_in_bytes,
    write_text_file,
    create_folder_writer,
)
from payroute.sources.tables import Table

# Tiered compaction: every COMPACTION_INTERVAL deltas are merged into one folder, and likewise at each higher tier,
# so a read opens fewer than that many folders per tier. Once the deltas reach COMPACTION_RATIO of the snapshot's
# size, they are compacted into a new snapshot. Folders covered by a later one can be expired.
COMPACTION_INTERVAL = 8
COMPACTION_RATIO = 0.25

# Rows per Parquet page in a bulk commit. Its files have overlapping ``reach`` ranges, so reads rely on page skipping.
BULK_PAGE_ROWS = 4096

Ranges = Sequence[tuple[int, int]]


class VersionConflictError(RuntimeError):
    """A table's version history does not match what its writer committed."""


class _Version(NamedTuple):
    """A folder holding all changes after version ``since``, up to and including version ``number``."""

    number: int
    since: int
    folder: str


@dataclass
class KeyedTable:
    """A versioned table in ``folder`` with schema ``layout``, unique by ``key``. Without a key, it is append-only.

    ``reach`` names two integer columns, or the same one twice: the lower and upper bound, such as an id or a
    time, of a row's lookup range. Files are range-partitioned and sorted by them, so range reads can skip data
    using Parquet statistics. A row whose bounds change also needs a tombstone with its old bounds.

    ``replaced_by`` names a column whose groups of rows are only ever replaced by a commit that also deletes them.
    Reads then only check tombstones, and shuffle little more than the rows of the affected groups.
    """

    spark: SparkSession
    folder: str
    layout: Table
    key: tuple[str, ...] = ()
    reach: tuple[str, str] | tuple[()] = ()
    writer: str = "a batch job"
    replaced_by: str | None = None

    def latest_version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        committed_versions = (
            v.number
            for v in self._versions()
            if has_success_marker(self.spark, v.folder)
        )
        return next(committed_versions, -1)

    def read(
        self, version: int | None = None, within: Ranges | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest), optionally only rows overlapping a ``within`` range."""
        return (
            self._current(self._chain(version), within)
            .where("NOT _removed")
            .drop("_version", "_removed")
        )

    def written_in(self, version: int) -> DataFrame:
        """Return the rows committed in ``version``."""
        return (
            self._committed(version).where("NOT _removed").drop("_version", "_removed")
        )

    def removed_in(self, version: int) -> DataFrame:
        """Return the keys marked as deleted in ``version``."""
        return self._committed(version).where("_removed").selectExpr(*self.key)

    def has_written(self, version: int) -> bool:
        """Return whether this writer has already committed ``version``. Raise if a different writer has."""
        if version > self.latest_version():
            return False
        committed_by = read_text_file(self.spark, self._note_of(version))
        if committed_by != self.writer:
            raise VersionConflictError(
                f"version {version} of {self.folder} is from {committed_by}, not from {self.writer}"
            )
        return True

    def commit(
        self,
        version: int,
        df: DataFrame,
        removed: DataFrame | None = None,
        bulk: bool = False,
    ) -> None:
        """Delete the keys in ``removed``, then upsert ``df``. A no-op if this writer already committed ``version``.

        Use ``bulk`` for data that spans many tasks. It skips the shuffle: each task sorts and writes its own partition.
        """
        if self.has_written(version):
            return
        commit_df = self.layout.conform(df).selectExpr("*", "false AS _removed")
        if removed is not None:
            tombstone_columns = dict.fromkeys(
                filter(None, (*self.key, *self.reach, self.replaced_by))
            )
            tombstones_df = removed.selectExpr(*tombstone_columns, "true AS _removed")
            commit_df = commit_df.unionByName(tombstones_df, allowMissingColumns=True)
        is_first_commit = self.latest_version() < 0
        write_text_file(self.spark, self._note_of(version), self.writer)
        versioned_df = commit_df.selectExpr("*", f"{version}L AS _version")
        self._write(
            version, "full" if is_first_commit else "changes", versioned_df, bulk
        )
        if not is_first_commit and version % COMPACTION_INTERVAL == 0:
            self._compact(version)

    def _compact(self, version: int) -> None:
        snapshot, *deltas = self._chain()
        delta_bytes = sum(
            get_size_in_bytes(self.spark, delta.folder) for delta in deltas
        )
        if delta_bytes >= COMPACTION_RATIO * get_size_in_bytes(
            self.spark, snapshot.folder
        ):
            self._write(
                version,
                "full",
                self._current([snapshot, *deltas]).where("NOT _removed"),
            )
            return
        span = COMPACTION_INTERVAL
        while version % (span * COMPACTION_INTERVAL) == 0:
            span *= COMPACTION_INTERVAL
        recent_deltas = [delta for delta in deltas if delta.number > version - span]
        # Keep every tombstone: it may mask a row in an older folder whose key has since moved to different bounds.
        merged_df = (
            self._current(recent_deltas)
            .where("NOT _removed")
            .union(self._scan(recent_deltas).where("_removed"))
        )
        self._write(version, f"since-{recent_deltas[0].since}", merged_df)

    def _write(
        self, version: int, kind: str, df: DataFrame, bulk: bool = False
    ) -> None:
        options = {"compression": "zstd"}
        if self.reach and bulk:
            df = df.sortWithinPartitions(*self.reach)
            options["parquet.page.row.count.limit"] = BULK_PAGE_ROWS
        elif self.reach:
            # Salt with the partition id to split skewed values across partitions, even if the rows are duplicates.
            range_columns = [*dict.fromkeys(self.reach + self.key), "_task"]
            partitioned_df = df.withColumn(
                "_task", spark_partition_id()
            ).repartitionByRange(*range_columns)
            df = partitioned_df.drop("_task").sortWithinPartitions(*self.reach)
        create_folder_writer(df, self._folder_of(version, kind)).options(
            **options
        ).save()

    def _current(
        self, chain: list[_Version], within: Ranges | None = None
    ) -> DataFrame:
        """Return the rows and tombstones in ``chain`` that are not superseded by a later version in it."""
        df = self._scan(chain, within)
        if not self.key or len(chain) < 2:
            return df
        changes_df = self._scan(chain[1:], within)
        if not self.replaced_by:
            return self._unchanged(df, changes_df)
        tombstones_df = changes_df.where("_removed")
        # Tombstones committed without ``replaced_by`` carry only the key.
        has_group_key = (
            self.replaced_by in self.key
            or tombstones_df.where(f"{self.replaced_by} IS NULL").isEmpty()
        )
        candidates_df, unaffected_df = prefilter_by_keys(
            df, tombstones_df, [self.replaced_by] if has_group_key else self.key
        )
        return unaffected_df.union(self._unchanged(candidates_df, tombstones_df))

    def _unchanged(self, df: DataFrame, changes: DataFrame) -> DataFrame:
        latest_changes_df = changes.groupBy(*self.key).agg(
            F.max("_version").alias("_changed_in")
        )
        joined_df = df.join(latest_changes_df, list(self.key), "left")
        return joined_df.where("_changed_in IS NULL OR _changed_in <= _version").select(
            *df.columns
        )

    def _committed(self, version: int) -> DataFrame:
        delta_folder = self._folder_of(version, "changes")
        folder = (
            delta_folder
            if has_success_marker(self.spark, delta_folder)
            else self._folder_of(version, "full")
        )
        return self._scan([_Version(version, version - 1, folder)])

    def _folder_of(self, version: int, kind: str) -> str:
        return f"{self.folder}/{version:010d}-{kind}"

    def _note_of(self, version: int) -> str:
        return f"{self.folder}/_writers/{version:010d}"

    def _versions(self) -> list[_Version]:
        """List all version folders, newest first, breaking ties by the widest version span."""
        versions = []
        for name in list_folder(self.spark, self.folder):
            number, *kind = name.split("-")
            if number.isdigit():
                since = {"full": -1, "changes": int(number) - 1}.get(kind[0], kind[-1])
                versions.append(
                    _Version(int(number), int(since), f"{self.folder}/{name}")
                )
        return sorted(versions, key=lambda v: (-v.number, v.since))

    def _chain(self, max_version: int | None = None) -> list[_Version]:
        """Return the latest committed snapshot and the fewest committed deltas covering later changes, oldest first."""
        chain = []
        for version in self._versions():
            if (
                max_version is None or version.number <= max_version
            ) and has_success_marker(self.spark, version.folder):
                chain.append(version)
                max_version = version.since
        return chain[::-1]

    def _scan(
        self, versions: list[_Version], within: Ranges | None = None
    ) -> DataFrame:
        ddl = f"{self.layout.ddl}, _removed boolean, _version bigint"
        if not versions:
            return create_small_dataframe(self.spark, [], ddl)
        df = self.spark.read.schema(ddl).parquet(*(v.folder for v in versions))
        if within is None:
            return df
        start_column, end_column = self.reach
        return df.where(
            " OR ".join(
                f"{end_column} >= {low}L AND {start_column} <= {high}L"
                for low, high in within
            )
            or "false"
        )
