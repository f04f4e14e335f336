"""Compute term frequencies with single-pass in-memory indexing (SPIMI; Heinz and Zobel, 2003).

Each task accumulates postings in a block until it reaches the memory limit, then spills the block as a run
sorted by term and hash-partitioned into shards. Each shard's runs are combined with a heap-based k-way merge.

A merge reads at most ``fan_in`` runs. If there are more, the merged runs are split into finer shards and merged
again. Regardless of corpus size, a merge therefore holds about one block, receives a frequent term at most
``fan_in`` times, and a run is split into at most ``fan_in`` rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from payroute.llm.arrays import sizes_to_offsets, sum_by_group
from payroute.llm.text import Words, rebatch_by_bytes, utf8
from payroute.runtime import StagedTable, staged

# Lowercases A-Z and maps non-letter ASCII to spaces, so splitting a text into words yields its terms.
TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
).lower()
# Bytes of text tokenized at a time.
BATCH_BYTES = 2 << 20
# A spilled run is written and read back in this many parts, so that the JVM never holds all runs of a task at once.
PARTS_PER_RUN = 8

# One shard of a run, with the fields of ``_Postings``.
RUN_SCHEMA = pa.schema(
    {
        "run": pa.int64(),
        "shard": pa.int64(),
        "terms": pa.list_(pa.binary()),
        "groups": pa.list_(pa.struct({"lang": pa.string(), "source": pa.string()})),
        **dict.fromkeys(("term", "group"), pa.list_(pa.int32())),
        **dict.fromkeys(("occurrences", "n_docs"), pa.list_(pa.int64())),
    }
)
FREQUENCY_SCHEMA = "lang string, source string, term string, occurrences bigint, lang_occurrences bigint"


class _Postings(NamedTuple):
    """Columnar postings: entry ``i`` holds the term and document frequency of ``terms[term[i]]`` in ``groups[group[i]]``."""

    terms: pa.Array
    groups: list[tuple[str, str]]
    term: np.ndarray
    group: np.ndarray
    occurrences: np.ndarray
    n_docs: np.ndarray

    @property
    def n_bytes(self) -> int:
        return self.terms.nbytes + sum(column.nbytes for column in self[2:])


def group_columns() -> list:
    """Return the ``lang`` and ``source`` columns with nulls replaced by empty strings."""
    return [
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("lang", "source")
    ]


def term_frequencies(
    docs: DataFrame, min_docs: int = 1, block_bytes: int = 32 << 20, fan_in: int = 64
) -> DataFrame:
    """Count ``occurrences`` of each ``term`` per ``lang`` and ``source``, and ``lang_occurrences`` across sources.

    A term is a sequence of ASCII letters and non-ASCII characters, with A-Z lowercased. A term is kept for a
    language if it appears in at least ``min_docs`` of that language's rows. ``block_bytes`` and ``fan_in`` bound
    memory usage and do not affect the counts.

    A null text, language or source is treated as empty. Texts are never truncated, and duplicate rows are counted
    each time. Other columns are ignored, and empty input returns no rows.
    """
    if block_bytes < 1 or fan_in < 2:
        raise ValueError("block_bytes must be positive and fan_in at least 2")
    schema = from_arrow_schema(RUN_SCHEMA)
    indexed = docs.select(*group_columns(), utf8()).mapInArrow(
        partial(_build_index_runs, block_bytes, fan_in), schema
    )
    spilled = StagedTable(
        indexed.withColumn("task", spark_partition_id()),
        max(fan_in // PARTS_PER_RUN, 1),
    )
    n_tasks, runs_per_task = spilled.rows.selectExpr(
        "zeroifnull(max(task)) + 1", "zeroifnull(max(run)) + 1"
    ).first()

    def group_for_merge(runs: DataFrame):
        return runs.withColumn("run", expr(f"run div {fan_in}")).groupBy("run", "shard")

    runs = spilled.rows.withColumn("run", expr(f"task * {runs_per_task}L + run")).drop(
        "task"
    )
    n_runs, n_shards = n_tasks * runs_per_task, fan_in
    while n_runs > fan_in:
        n_runs = -(-n_runs // fan_in)
        n_shards *= min(n_runs, fan_in)
        runs = group_for_merge(runs).applyInArrow(_make_run_merger(n_shards), schema)
    frequencies = staged(
        group_for_merge(runs).applyInArrow(
            lambda rows: _term_frequencies(_heap_merged(rows), min_docs),
            FREQUENCY_SCHEMA,
        )
    )
    spilled.discard()
    return frequencies


def _build_index_runs(
    block_bytes: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a task's sorted runs. A full block is compacted first, and spilled if it is still at least half full."""
    block, run_ids = [], count()
    for batch in rebatch_by_bytes(batches, min(BATCH_BYTES, block_bytes)):
        block.append(_build_postings(batch))
        if sum(part.n_bytes for part in block) >= block_bytes:
            block = [_compact_postings(block)]
            if 2 * block[0].n_bytes >= block_bytes:
                yield _split_into_shards(
                    _sort_by_term(block.pop()), next(run_ids), n_shards
                )
    if block:
        yield _split_into_shards(
            _sort_by_term(_compact_postings(block)), next(run_ids), n_shards
        )


def _build_postings(batch: pa.Table) -> _Postings:
    """Build postings for a batch. Sorting documents by group keeps postings with the same term and group adjacent."""
    langs, sources, texts = (
        batch.sort_by([("lang", "ascending"), ("source", "ascending")])
        .to_pydict()
        .values()
    )
    groups, doc_group_ids = _factorize(zip(langs, sources, strict=True))
    words = Words([text.translate(TERM_TRANSLATION_TABLE) for text in texts])
    word_doc_ids = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    term_doc_keys, occurrences = np.unique(
        words.kinds.astype(np.int64) * len(texts) + word_doc_ids, return_counts=True
    )
    term_ids, doc_ids = np.divmod(term_doc_keys, len(texts))
    terms = words.spellings.cast(pa.binary())
    return _aggregate_postings(
        _Postings(
            terms,
            groups,
            term_ids,
            doc_group_ids[doc_ids],
            occurrences,
            np.ones_like(occurrences),
        )
    )


def _compact_postings(parts: Sequence[_Postings]) -> _Postings:
    encoded_terms = pa.concat_arrays([part.terms for part in parts]).dictionary_encode()
    return _combine_postings(
        parts, encoded_terms.dictionary, encoded_terms.indices.to_numpy()
    )


def _sort_by_term(postings: _Postings) -> _Postings:
    return _reorder_terms(postings, pc.sort_indices(postings.terms).to_numpy())


def _heap_merged(rows: pa.Table) -> _Postings:
    """Merge several runs into one sorted by term. The heap holds the next term of each run."""
    runs = []
    for terms, groups, *numeric_columns in zip(
        *rows.select(_Postings._fields).columns, strict=True
    ):
        group_keys = [(group["lang"], group["source"]) for group in groups.as_py()]
        runs.append(
            _Postings(
                terms.values,
                group_keys,
                *(column.values.to_numpy() for column in numeric_columns),
            )
        )
    offsets = sizes_to_offsets([len(run.terms) for run in runs]).tolist()
    merged_terms, term_id_map = [], [0] * offsets[-1]
    for term, index in heapq.merge(
        *(
            zip(run.terms.to_pylist(), count(offset))
            for run, offset in zip(runs, offsets)
        )
    ):
        if not merged_terms or term != merged_terms[-1]:
            merged_terms.append(term)
        term_id_map[index] = len(merged_terms) - 1
    return _combine_postings(
        runs, pa.array(merged_terms, pa.binary()), np.array(term_id_map)
    )


def _make_run_merger(n_shards: int):
    return lambda rows: pa.Table.from_batches(
        [_split_into_shards(_heap_merged(rows), rows["run"][0].as_py(), n_shards)]
    )


def _split_into_shards(run: _Postings, number: int, n_shards: int) -> pa.RecordBatch:
    """Hash-partition a run by term into one ``RUN_SCHEMA`` row per non-empty shard, preserving term order."""
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, run.terms.to_pylist()), np.uint64, len(run.terms)
    )
    term_shards = (hashes % np.uint64(n_shards)).astype(np.int64)
    run = _reorder_terms(run, np.argsort(term_shards, kind="stable"))
    shards, sizes = np.unique(term_shards, return_counts=True)
    order = np.argsort(run.term, kind="stable")
    term_bounds = sizes_to_offsets(sizes)
    indices_by_shard = np.split(
        order, np.searchsorted(run.term[order], term_bounds[1:-1])
    )
    rows = []
    for shard, (start, end), indices in zip(
        shards.tolist(), pairwise(term_bounds.tolist()), indices_by_shard
    ):
        used_groups, group_ids = np.unique(run.group[indices], return_inverse=True)
        dictionaries = run.terms[start:end].to_pylist(), [
            run.groups[group_id] for group_id in used_groups
        ]
        local_ids = (run.term[indices] - start).astype(np.int32), group_ids.astype(
            np.int32
        )
        rows.append(
            dict(
                zip(
                    RUN_SCHEMA.names,
                    (
                        number,
                        shard,
                        *dictionaries,
                        *local_ids,
                        run.occurrences[indices],
                        run.n_docs[indices],
                    ),
                )
            )
        )
    return pa.RecordBatch.from_pylist(rows, RUN_SCHEMA)


def _term_frequencies(postings: _Postings, min_docs: int) -> pa.Table:
    langs, sources = (
        pa.array(names, pa.string()) for names in zip(*postings.groups, strict=True)
    )
    lang_ids = langs.dictionary_encode().indices.to_numpy()[postings.group]
    term_lang_keys, key_ids = np.unique(
        postings.term * len(langs) + lang_ids, return_inverse=True
    )
    frequent_indices = np.flatnonzero(
        sum_by_group(key_ids, postings.n_docs, len(term_lang_keys))[key_ids] >= min_docs
    )
    return pa.table(
        {
            "lang": langs.take(postings.group[frequent_indices]),
            "source": sources.take(postings.group[frequent_indices]),
            "term": postings.terms.take(postings.term[frequent_indices]).view(
                pa.string()
            ),
            "occurrences": postings.occurrences[frequent_indices],
            "lang_occurrences": sum_by_group(
                key_ids, postings.occurrences, len(term_lang_keys)
            )[key_ids[frequent_indices]],
        }
    )


def _combine_postings(
    parts: Sequence[_Postings], terms: pa.Array, term_id_map: np.ndarray
) -> _Postings:
    """Combine the postings of all parts. ``term_id_map`` maps their concatenated terms to indices in ``terms``."""
    groups, group_id_map = _factorize(group for part in parts for group in part.groups)
    term_ids, group_ids, occurrences, n_docs = map(
        np.concatenate, zip(*(part[2:] for part in parts), strict=True)
    )
    sizes = [len(part.term) for part in parts]
    term_ids = term_id_map[
        term_ids
        + np.repeat(sizes_to_offsets([len(part.terms) for part in parts])[:-1], sizes)
    ].astype(np.int64)
    group_ids = group_id_map[
        group_ids
        + np.repeat(sizes_to_offsets([len(part.groups) for part in parts])[:-1], sizes)
    ]
    order = np.argsort(term_ids * len(groups) + group_ids)
    return _aggregate_postings(
        _Postings(
            terms,
            groups,
            term_ids[order],
            group_ids[order],
            occurrences[order],
            n_docs[order],
        )
    )


def _aggregate_postings(postings: _Postings) -> _Postings:
    """Sum consecutive postings with the same term and group into one."""
    terms, groups, term_ids, group_ids, *counts = postings
    starts = np.flatnonzero(
        np.diff(term_ids, prepend=-1) | np.diff(group_ids, prepend=-1)
    )
    return _Postings(
        terms,
        groups,
        term_ids[starts],
        group_ids[starts],
        *(np.add.reduceat(column, starts) for column in counts),
    )


def _reorder_terms(postings: _Postings, order: np.ndarray) -> _Postings:
    return postings._replace(
        terms=postings.terms.take(order), term=np.argsort(order)[postings.term]
    )


def _factorize(values) -> tuple[list, np.ndarray]:
    """Return the distinct values in order of appearance, and each input value's index among them."""
    code_by_value = {}
    codes = [code_by_value.setdefault(value, len(code_by_value)) for value in values]
    return list(code_by_value), np.array(codes, np.int64)
