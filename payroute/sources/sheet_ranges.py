"""Read CSV files of any size in parallel, even when quoted fields contain line breaks.

Spark's multiline CSV reader is limited to one task per file. This module has Spark split the files into byte
ranges and reads them in two passes. The first counts the quotes in each range: an odd count before a range means
that it starts inside a quoted field. The second uses this to find record boundaries and parses records in place.
Only records that span ranges are shuffled, as fragments, and reassembled.

The module is pickled by value, so the executors do not need the package installed.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from payroute.runtime import StagedTable, clone_session
from payroute.sources.spreadsheet import CSV_OPTIONS, typed_cell

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A quoted field that spans whole ranges totalling more bytes than this is treated as an unclosed quote.
MAX_FIELD_BYTES = 256 << 20
# First-pass range metadata is broadcast up to this size (about a million ranges). Above it, the lines are shuffled.
MAX_BROADCAST_BYTES = 256 << 20

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_RANGE_FIELDS = {"file": pa.string(), "start": pa.int64(), "header": pa.binary()}
_RANGE_STATS_SCHEMA = pa.schema(
    {**_RANGE_FIELDS, "n_bytes": pa.int64(), "n_odd_lines": pa.int64()}
)
_FRAGMENT_TYPE = pa.struct(
    {**_RANGE_FIELDS, "opened_at": pa.int64(), "text": pa.binary()}
)

Batches = Iterator[pa.RecordBatch]


class _FileRange(NamedTuple):
    """A byte range of ``file`` at offset ``start``. If it starts mid-record, that record began in range ``opened_at``."""

    file: str
    start: int
    header: bytes | None = None
    opened_at: int | None = None


def read_csv_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    aliases: Mapping[str, str],
) -> DataFrame:
    """Read CSV files and folders, cast to ``schema``. Records are parsed once and stored in staging tables.

    Columns are resolved from each file's header by name, falling back to header names that ``aliases`` maps to
    them. CRLF line endings are accepted and blank lines are skipped. The read fails on a missing column, a record
    with the wrong number of fields, an unclosed quote or a value that does not fit its type.
    """
    # Pin the partition count so both passes see the same ranges, even if the cluster scales between them.
    min_partitions = spark.conf.get(_MIN_PARTITIONS_SETTING, None) or str(
        spark.sparkContext.defaultParallelism
    )
    reader = clone_session(
        spark, {_MIN_PARTITIONS_SETTING: min_partitions}
    ).read.options(lineSep="\n", recursiveFileLookup=True)
    range_exprs = "_metadata.file_path AS file", "_metadata.file_block_start AS start"
    lines_df = reader.text(list(paths)).selectExpr(
        *range_exprs, "binary(value) AS line"
    )

    ranges_table = StagedTable(
        _with_quote_state(
            lines_df.mapInArrow(
                _compute_range_stats, from_arrow_schema(_RANGE_STATS_SCHEMA)
            )
        )
    )
    size_expr = "zeroifnull(sum(length(file) + length(header) + 64))"
    error_message, n_continuations, n_bytes = ranges_table.rows.selectExpr(
        "min(fault)", "count(opened_at)", size_expr
    ).first()
    if error_message:
        raise ValueError(error_message)

    parser = _CsvParser(schema.names, aliases)
    typed_columns = [typed_cell(field) for field in schema]
    enriched_df = _join_range_metadata(
        lines_df,
        ranges_table.rows.select(*_FileRange._fields),
        broadcast=n_bytes <= MAX_BROADCAST_BYTES,
    )
    records_df = enriched_df.mapInArrow(
        parser.within_ranges, from_arrow_schema(parser.schema)
    )
    parsed_table = StagedTable(records_df.select(*typed_columns, "_fragment"))
    ranges_table.discard()
    complete_df = (
        parsed_table.read(spark).where("_fragment.start IS NULL").drop("_fragment")
    )
    if not n_continuations:
        return complete_df

    fragments_by_record = (
        parsed_table.rows.select("_fragment.*")
        .where("start IS NOT NULL")
        .groupBy("file", "opened_at", "header")
    )
    spanning_df = fragments_by_record.agg(
        expr("sort_array(collect_list(struct(start, text))).text AS texts")
    )
    reassembled_df = spanning_df.mapInArrow(
        parser.across_ranges, from_arrow_schema(parser.schema)
    ).select(*typed_columns)
    return complete_df.union(StagedTable(reassembled_df).read(spark))


def _compute_range_stats(batches: Batches) -> Batches:
    """Yield each range's size and number of lines with an odd quote count, plus the header for a file's first range."""
    for (file, start, *_), chunks in _group_by_range(batches):
        header = None
        header_lines = []
        n_bytes = 0
        n_odd_lines = 0
        for lines in chunks:
            is_odd = _has_odd_quotes(lines)
            if start == 0 and header is None:
                record_ends = _find_record_ends(is_odd, n_odd_lines)
                header_lines += lines[
                    : record_ends[0] if len(record_ends) else None
                ].to_pylist()
                header = b"\n".join(header_lines) if len(record_ends) else None
            n_bytes += lines.total_values_length + len(lines)
            n_odd_lines += int(is_odd.sum())
        yield pa.record_batch(
            [[file], [start], [header], [n_bytes], [n_odd_lines]], _RANGE_STATS_SCHEMA
        )


def _with_quote_state(range_stats_df: DataFrame) -> DataFrame:
    """Derive the ``_FileRange`` fields and a nullable ``fault``. A file's window has one row per range (8,000 per TB)."""
    running_window = "OVER (PARTITION BY file ORDER BY start)"
    file_window = "OVER (PARTITION BY file)"
    preceding_window = "OVER (PARTITION BY file ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    quote_state_df = range_stats_df.selectExpr(
        "*", f"zeroifnull(sum(n_odd_lines) {preceding_window}) % 2 = 1 AS starts_inside"
    )
    ranges_df = quote_state_df.selectExpr(
        "*",
        "starts_inside AND n_odd_lines = 0 AS all_inside",
        f"sum(n_bytes) {running_window} AS bytes_so_far",
    )
    field_bytes_expr = (
        f"bytes_so_far - max(IF(all_inside, NULL, bytes_so_far)) {running_window}"
    )
    error_expr = f"""CASE
        WHEN sum(n_odd_lines) {file_window} % 2 = 1 OR {field_bytes_expr} > {MAX_FIELD_BYTES} THEN 'a quote is not closed'
        WHEN start = 0 AND header IS NULL THEN 'the header does not end' END"""
    return ranges_df.selectExpr(
        "file",
        "start",
        f"max(header) {file_window} AS header",
        f"IF(starts_inside, max(IF(all_inside, NULL, start)) {preceding_window}, NULL) AS opened_at",
        f"concat({error_expr}, ' in ', file) AS fault",
    )


def _join_range_metadata(
    lines_df: DataFrame, ranges_df: DataFrame, broadcast: bool
) -> DataFrame:
    """Prepend the ``_FileRange`` fields to each ``line``, preserving line order within each range."""
    join_keys = ["file", "start"]
    if broadcast:
        return lines_df.join(F.broadcast(ranges_df), join_keys).select(
            *_FileRange._fields, "line"
        )
    numbered_df = lines_df.withColumn(
        "line_no", monotonically_increasing_id()
    ).repartition(*join_keys)
    return (
        numbered_df.join(ranges_df, join_keys)
        .sortWithinPartitions(*join_keys, "line_no")
        .select(*_FileRange._fields, "line")
    )


class _CsvParser(NamedTuple):
    """Parses lines into the requested ``columns`` as strings. An empty field is null; a quoted empty field is ''."""

    columns: Sequence[str]
    aliases: Mapping[str, str]

    @property
    def schema(self) -> pa.Schema:
        return pa.schema(
            {**dict.fromkeys(self.columns, pa.string()), "_fragment": _FRAGMENT_TYPE}
        )

    def within_ranges(self, batches: Batches) -> Batches:
        """Yield each range's complete records, and a ``_fragment`` row for each partial record at its boundaries."""
        for file_range, chunks in _group_by_range(batches):
            names = self._field_names(file_range)
            opened_at = file_range.opened_at
            in_header = file_range.start == 0
            n_odd_lines = int(opened_at is not None)
            pending = []
            for lines in chunks:
                is_odd = _has_odd_quotes(lines)
                record_ends = _find_record_ends(is_odd, n_odd_lines)
                n_consumed = 0
                n_odd_lines += int(is_odd.sum())
                if len(record_ends) and (in_header or opened_at is not None):
                    if not in_header:
                        yield self._fragment(
                            file_range, opened_at, [*pending, lines[: record_ends[0]]]
                        )
                    opened_at = None
                    in_header = False
                    pending = []
                    n_consumed = record_ends[0]
                    record_ends = record_ends[1:]
                if len(record_ends):
                    n_blank = pc.is_in(
                        lines.take(record_ends - 1), pa.array([b"", b"\r"])
                    ).true_count
                    text = _join_lines([*pending, lines[n_consumed : record_ends[-1]]])
                    yield from _parse_records(
                        file_range,
                        names,
                        self.columns,
                        text,
                        len(record_ends) - n_blank,
                    )
                    pending, n_consumed = [], record_ends[-1]
                pending.append(lines[n_consumed:])
            if n_odd_lines % 2:
                yield self._fragment(
                    file_range,
                    file_range.start if opened_at is None else opened_at,
                    pending,
                )

    def across_ranges(self, batches: Batches) -> Batches:
        """Reassemble and parse one record from each (file, first range, header, fragment texts) row."""
        for batch in batches:
            for file, start, header, fragments in zip(
                *batch.to_pydict().values(), strict=True
            ):
                file_range = _FileRange(file, start, header)
                yield from _parse_records(
                    file_range,
                    self._field_names(file_range),
                    self.columns,
                    b"\n".join(fragments),
                    1,
                )

    def _fragment(
        self, place: _FileRange, opened_at: int, chunks: Sequence[pa.Array]
    ) -> pa.RecordBatch:
        fragment = (*place._replace(opened_at=opened_at), _join_lines(chunks))
        return pa.RecordBatch.from_pylist([{"_fragment": fragment}], self.schema)

    def _field_names(self, place: _FileRange) -> list[str]:
        """Return the column name for each header field, or a positional placeholder if it is not requested."""
        header_names = next(
            csv.reader(
                [place.header.decode(errors="replace")], delimiter=CSV_OPTIONS["sep"]
            )
        ) or [""]
        for alias, name in self.aliases.items():
            if alias in header_names and name not in header_names:
                header_names[header_names.index(alias)] = name
        if missing := [name for name in self.columns if name not in header_names]:
            raise ValueError(f"{place.file} lacks the columns {', '.join(missing)}")
        columns_by_index = {header_names.index(name): name for name in self.columns}
        return [
            columns_by_index.get(index, f"#{index}")
            for index in range(len(header_names))
        ]


def _parse_records(
    place: _FileRange,
    names: list[str],
    columns: Sequence[str],
    text: bytes,
    n_records: int,
) -> Batches:
    """Parse ``columns`` from complete records with fields ``names``, expecting the ``n_records`` found by quote parity."""
    if not n_records:
        return
    # The leading newline stops Arrow from stripping a byte order mark that is part of the first field.
    source = pa.BufferReader(b"\n" + text + b"\n")
    options = (
        arrow_csv.ReadOptions(
            column_names=names, use_threads=False, block_size=source.size() + 1
        ),
        arrow_csv.ParseOptions(delimiter=CSV_OPTIONS["sep"], newlines_in_values=True),
        arrow_csv.ConvertOptions(
            include_columns=columns,
            column_types=dict.fromkeys(columns, pa.string()),
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
        ),
    )
    error_prefix = f"[MALFORMED_RECORD] in {place.file} after byte {place.start:,}"
    try:
        table = arrow_csv.read_csv(source, *options)
    except pa.ArrowInvalid as error:
        raise ValueError(f"{error_prefix}: {error}") from None
    if table.num_rows != n_records:
        raise ValueError(
            f"{error_prefix}: a field with a quote or a carriage return is not quoted"
        )
    yield from table.append_column(
        "_fragment", pa.nulls(n_records, _FRAGMENT_TYPE)
    ).to_batches()


def _group_by_range(
    batches: Batches,
) -> Iterator[tuple[_FileRange, Iterator[pa.Array]]]:
    """Group a task's lines by file range, with one chunk of lines per Arrow batch."""

    def iter_chunks() -> Iterator[tuple[_FileRange, pa.Array]]:
        for batch in batches:
            *range_columns, lines = batch.columns
            is_boundary = pc.or_(
                *(pc.not_equal(column[1:], column[:-1]) for column in range_columns[:2])
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(lines)]
            ):
                yield _FileRange(
                    *(column[start].as_py() for column in range_columns)
                ), lines[start:end].cast(pa.binary())

    return (
        (file_range, map(itemgetter(1), group))
        for file_range, group in groupby(iter_chunks(), itemgetter(0))
    )


def _has_odd_quotes(lines: pa.Array) -> np.ndarray:
    return pc.count_substring(lines, '"').to_numpy() % 2


def _find_record_ends(is_odd: np.ndarray, n_odd_before: int) -> np.ndarray:
    """Return each record's exclusive end index: the line offsets at which no quote is open."""
    return np.flatnonzero((n_odd_before + np.cumsum(is_odd)) % 2 == 0) + 1


def _join_lines(chunks: Sequence[pa.Array]) -> bytes:
    lines = pa.concat_arrays(chunks)
    return pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), b"\n")[
        0
    ].as_py()
