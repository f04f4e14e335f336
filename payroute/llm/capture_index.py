"""Index the capture history of every URL in a set of archives, using an external merge sort.

Each archive's captures are sorted by the task that reads it and stored as a run. Spark range-partitions the
runs by sort key, and a loser tree (Knuth, The Art of Computer Programming, 5.4.1) merges the runs in each
partition. Partitioning uses the full key, so even the captures of a single URL are spread across tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payroute.llm.warc import RECORD_SCHEMA, repartition_archives, iter_records
from payroute.runtime import get_shuffle_partitions, staged

ORDER = ("url_key", "captured_at", "page_id", "archive", "offset")
CAPTURE_SCHEMA = f"url_key string, {RECORD_SCHEMA}"

URL_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z\d+.-]*)://(?:[^/?#]*@)?(?P<host>\[[^\]/?#]*\]|[^:/?#]*)(?::(?P<port>\d*))?"
    r"(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#.*)?"
)
DEFAULT_PORTS = {"http": "80", "https": "443"}


def index_captures(
    manifest_df: DataFrame, captures_per_partition: int = 100_000
) -> DataFrame:
    """Return one row per record with ``position``, ``capture_no``, ``url_key`` and the ``RECORD_SCHEMA`` columns.

    ``position`` is a zero-based global index ordered by URL key and time, with ties broken by page id (nulls
    first), archive and offset. ``capture_no`` is the zero-based index within a URL key. An empty manifest
    produces no rows. Each task merges at most about ``captures_per_partition`` rows.
    """
    n_captures = manifest_df.agg(zeroifnull(F.sum("n_records"))).first()[0]
    min_partitions = min(
        get_shuffle_partitions(manifest_df.sparkSession), n_captures // 1000
    )
    n_partitions = max(-(-n_captures // captures_per_partition), min_partitions, 1)
    partitioned_df = staged(_build_sorted_runs(manifest_df)).repartitionByRange(
        n_partitions, *ORDER
    )
    runs_df = partitioned_df.sortWithinPartitions("archive", "place").drop("place")
    merged_df = runs_df.mapInArrow(
        _merge_runs, f"{CAPTURE_SCHEMA}, place bigint, place_in_key bigint"
    )
    merged_df = staged(merged_df.withColumn("range_no", spark_partition_id()))

    joined_df = merged_df.join(staged(_range_offsets(merged_df)), "range_no")
    return joined_df.selectExpr(
        "rows_before + place AS position",
        "place_in_key + if(url_key = open_key, open_captures, 0) AS capture_no",
        *StructType.fromDDL(CAPTURE_SCHEMA).names,
    )


def url_key(url: str) -> str:
    """Return a lowercase SURT-style key, e.g. ``com,example)/a?x=1``, so that a site's pages sort together.

    Reverses the host, sorts the query parameters, and drops the scheme, user info, ``www``, default port,
    trailing slash and fragment. Input that does not parse as a URL with a host is returned unchanged.
    """
    match = URL_PATTERN.fullmatch(url.lower())
    if not match:
        return url
    scheme, host, port, path, query = match.groups("")
    is_ip_address = host.startswith("[") or host.replace(".", "").isdigit()
    host_key = (
        host
        if is_ip_address
        else ",".join(reversed(host.removeprefix("www.").rstrip(".").split(".")))
    )
    if port and port != DEFAULT_PORTS.get(scheme):
        host_key += f":{port}"
    return f"{host_key}){path.removesuffix('/') or '/'}" + (
        f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    )


def merge_sorted(runs: Sequence[Iterable[tuple]]) -> Iterator[tuple]:
    """Perform a k-way merge of sorted runs with a loser tree, using one comparison per item per level.

    Each internal node stores the run that lost the comparison there. When the winner advances to its next item,
    only the comparisons on its path to the root are repeated. An exhausted run always loses.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    n_runs = len(runs)

    def sorts_before(run: int, other: int) -> bool:
        return heads[run] is not None and (
            heads[other] is None or heads[run] < heads[other]
        )

    if not n_runs:
        return
    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )
    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner], node = next(iterators[winner], None), n_runs + winner
        while node := node // 2:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner


def _build_sorted_runs(manifest_df: DataFrame) -> DataFrame:
    """Sort each archive's captures into a run, adding ``place`` as the index within that run."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(CAPTURE_SCHEMA))

    def sort_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (
            archive for batch in batches for archive in batch["archive"].to_pylist()
        ):
            captures = (
                record | {"url_key": url_key(record["url"]), "payload": None}
                for record in iter_records(archive)
            )
            capture_batches = [
                pa.RecordBatch.from_pylist(chunk, arrow_schema)
                for chunk in batched(captures, 10_000)
            ]
            run = pa.Table.from_batches(capture_batches, arrow_schema)
            run = run.sort_by(
                [(name, "ascending") for name in ORDER], null_placement="at_start"
            )
            yield from run.append_column(
                "place", pa.array(np.arange(run.num_rows))
            ).to_batches(10_000)

    return repartition_archives(manifest_df).mapInArrow(
        sort_archives, f"{CAPTURE_SCHEMA}, place bigint"
    )


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a partition's consecutive sorted runs, and number the rows within the partition and each URL key."""
    input_batches = list(batches)
    if not input_batches:
        return
    captures = pa.Table.from_batches(input_batches)
    timestamps = captures["captured_at"].cast(pa.int64())
    page_ids = captures["page_id"]
    sort_columns = (
        captures["url_key"],
        timestamps,
        page_ids.is_valid(),
        page_ids.fill_null(0),
        captures["archive"],
        captures["offset"],
    )
    entries = list(
        zip(
            *(column.to_numpy().tolist() for column in sort_columns),
            range(captures.num_rows),
            strict=True,
        )
    )
    runs = [
        entries[start:end]
        for start, end in pairwise(_group_boundaries(captures["archive"]))
    ]

    merged = captures.take([entry[-1] for entry in merge_sorted(runs)])
    row_indices = np.arange(merged.num_rows)
    bounds = _group_boundaries(merged["url_key"])
    merged = merged.append_column("place", pa.array(row_indices))
    merged = merged.append_column(
        "place_in_key", pa.array(row_indices - np.repeat(bounds[:-1], np.diff(bounds)))
    )
    yield from merged.to_batches(10_000)


def _group_boundaries(values: pa.ChunkedArray) -> np.ndarray:
    """Return the start offset of each group of consecutive equal values, followed by the final end offset."""
    return np.append(0, pc.run_end_encode(values.combine_chunks()).run_ends)


def _range_offsets(merged_df: DataFrame) -> DataFrame:
    """Return each partition's row offset, the previous partition's last URL key, and that key's running count."""
    stats_df = merged_df.groupBy("range_no").agg(
        expr("count(*) AS size"),
        expr("max(url_key) AS last_key"),
        expr("max_by(place_in_key, place) + 1 AS last_captures"),
    )
    stats_df = stats_df.withColumn(
        "last_captures",
        expr("sum(last_captures) OVER (PARTITION BY last_key ORDER BY range_no)"),
    )
    return stats_df.selectExpr(
        "range_no",
        "sum(size) OVER (ORDER BY range_no) - size AS rows_before",
        "lag(last_key) OVER (ORDER BY range_no) AS open_key",
        "lag(last_captures) OVER (ORDER BY range_no) AS open_captures",
    )
