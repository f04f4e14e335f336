"""Per-partition partial aggregation for tree training.

Attempts are packed once into single-provider blocks. Each later pass assigns a block's rows to the
active nodes of all trees and emits partial counts for Spark to sum. With hundreds of counters per row,
this is the one place where NumPy is much faster than exploding rows in the JVM.

This module is pickled by value, so executors do not need the package installed.
"""

from __future__ import annotations

import itertools
import pickle
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sized so that a value's rank within its block fits in 16 bits.
BLOCK_ROWS = 1 << 16

# Maximum rows a task buffers in incomplete blocks. Bounds memory usage without affecting the counts.
MAX_BUFFERED_ROWS = 4 * BLOCK_ROWS

BLOCK_DDL = "provider int, tallies array<struct<fold: bigint, failures: bigint, successes: bigint>>, block binary"
_FOLD_COUNTS_TYPE = pa.struct(
    dict.fromkeys(("fold", "failures", "successes"), pa.int64())
)

SPAN_TYPES = {
    **dict.fromkeys(
        ("span", "node", "feature", "base_failures", "base_successes"), "bigint"
    ),
    "ceiling": "double",
}

Batches = Iterator[pa.RecordBatch]
CountFunction = Callable[..., Batches]

# Maps a provider index to each feature's bin upper bounds, in ascending order.
BinBounds = Mapping[int, Sequence[np.ndarray]]


class Node(NamedTuple):
    """A provider's training rows, excluding the held-out fold, filtered by (feature, threshold, left) conditions.

    Trees that start with the same splits have equal nodes, which are counted only once.
    """

    provider: int
    held_out_fold: int
    conditions: tuple[tuple[int, float, bool], ...] = ()

    def child(self, feature: int, threshold: float, left: bool) -> Node:
        return self._replace(conditions=(*self.conditions, (feature, threshold, left)))


class Spans(NamedTuple):
    """Feature value ranges (lo, hi] stored as parallel arrays, sorted by node index, feature and value.

    ``base_failures`` and ``base_successes`` are the node's outcome counts below the range.
    Splits in the range with an impurity above ``ceiling`` can be pruned.
    """

    node: np.ndarray
    feature: np.ndarray
    base_failures: np.ndarray
    base_successes: np.ndarray
    ceiling: np.ndarray
    lo: np.ndarray
    hi: np.ndarray

    def edges(self, parts: int) -> np.ndarray:
        return np.minimum(np.linspace(self.lo, self.hi, parts + 1), self.hi).T

    def described(self, span_idx: np.ndarray) -> dict[str, np.ndarray]:
        """Return the ``SPAN_TYPES`` columns for the given span indices."""
        return {
            name: span_idx if name == "span" else getattr(self, name).take(span_idx)
            for name in SPAN_TYPES
        }


class _Block:
    """A deserialized block: each feature's sorted distinct ``values``, and each row's value ranks, fold and outcome."""

    def __init__(self, provider: int, payload: memoryview):
        self.provider = provider
        self.values, self.ranks, self.fold, self.success = pickle.loads(payload)
        self._rows = {}

    def rows(self, fold: int, conditions: tuple, held_out: bool = False) -> np.ndarray:
        """Return the indices of a node's training rows, or of its held-out rows if ``held_out`` is set."""
        cache_key = (fold, conditions, held_out)
        if cache_key not in self._rows:
            if conditions:
                parent_rows = self.rows(fold, conditions[:-1], held_out)
                feature, threshold, left = conditions[-1]
                split_rank = int(
                    np.searchsorted(self.values[feature], threshold, "right")
                )
                self._rows[cache_key] = parent_rows.compress(
                    (self.ranks[feature].take(parent_rows) < split_rank) == left
                )
            else:
                self._rows[cache_key] = np.flatnonzero((self.fold == fold) == held_out)
        return self._rows[cache_key]

    def own(
        self, nodes: Sequence[Node], held_out: bool = False
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (node index, row indices) for each node that belongs to this block's provider."""
        for node_idx, (provider, fold, conditions) in enumerate(nodes):
            if provider == self.provider:
                yield node_idx, self.rows(fold, conditions, held_out)

    def within(
        self, nodes: Sequence[Node], spans: Spans, edges: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (feature, row indices, span indices, bin indices) for the rows that fall in a span of their node."""
        matches_by_feature = {}
        # Start offset of each (node, feature) group of spans.
        group_starts = np.flatnonzero(
            np.diff(spans.node, prepend=-1) | np.diff(spans.feature, prepend=-1)
        ).tolist()
        for start, end in itertools.pairwise([*group_starts, len(edges)]):
            provider, fold, conditions = nodes[spans.node[start]]
            if provider == self.provider:
                feature = spans.feature[start]
                rows = self.rows(fold, conditions)
                edge_ranks = np.searchsorted(
                    self.values[feature], edges[start:end].ravel(), "right"
                )
                edges_below = np.searchsorted(
                    edge_ranks, self.ranks[feature].take(rows), "right"
                )
                # A zero remainder means the row is past all edges of earlier spans and none of the next, so in no span.
                span_idx, edge_offset = np.divmod(edges_below, edges.shape[1])
                in_span = np.flatnonzero(edge_offset)
                matches_by_feature.setdefault(feature, []).append(
                    (rows[in_span], start + span_idx[in_span], edge_offset[in_span] - 1)
                )
        for feature, matches in matches_by_feature.items():
            yield feature, *map(np.concatenate, zip(*matches, strict=True))


def pack(batches: Batches) -> Batches:
    """Pack rows of (provider index, fold, success, features) into blocks with the ``BLOCK_DDL`` schema.

    With many providers, blocks may never fill, so the largest buffers are flushed once ``MAX_BUFFERED_ROWS`` is exceeded.
    """
    buffers = {}
    for batch in batches:
        providers, *columns = (column.to_numpy() for column in batch.columns)
        matrix = np.array(columns, dtype=np.float64)
        for provider in np.unique(providers).tolist():
            chunks = buffers.setdefault(provider, [])
            chunks.append(matrix.compress(providers == provider, axis=1))
            while _count_buffered_rows(chunks) > BLOCK_ROWS:
                yield _serialize_block(provider, _pop_block_rows(chunks))
        buffer_sizes = {
            provider: _count_buffered_rows(chunks)
            for provider, chunks in buffers.items()
        }
        while sum(buffer_sizes.values()) > MAX_BUFFERED_ROWS:
            provider_to_flush = max(buffer_sizes, key=buffer_sizes.get)
            del buffer_sizes[provider_to_flush]
            yield _serialize_block(
                provider_to_flush, np.hstack(buffers.pop(provider_to_flush))
            )
    for provider, chunks in buffers.items():
        yield _serialize_block(provider, np.hstack(chunks))


def _count_buffered_rows(pieces: list[np.ndarray]) -> int:
    return sum(chunk.shape[1] for chunk in pieces)


def _pop_block_rows(pieces: list[np.ndarray]) -> np.ndarray:
    """Pop one block of rows from ``pieces``. The remainder is copied because a view would keep all rows in memory."""
    combined = np.hstack(pieces)
    pieces[:] = [combined[:, BLOCK_ROWS:].copy()]
    return combined[:, :BLOCK_ROWS]


def _serialize_block(provider: int, matrix: np.ndarray) -> pa.RecordBatch:
    fold = matrix[0].astype(np.int32)
    success = matrix[1].astype(np.uint8)
    values, ranks = zip(
        *(np.unique(feature, return_inverse=True) for feature in matrix[2:]),
        strict=True,
    )
    fold_counts = [
        (fold_id, *np.bincount(success[fold == fold_id], minlength=2).tolist())
        for fold_id in np.unique(fold).tolist()
    ]
    return pa.record_batch(
        {
            "provider": pa.array([provider], pa.int32()),
            "tallies": pa.array([fold_counts], pa.list_(_FOLD_COUNTS_TYPE)),
            "block": [
                pickle.dumps((values, np.array(ranks, dtype=np.uint16), fold, success))
            ],
        }
    )


def _unpack(batches: Batches) -> Iterator[_Block]:
    for batch in batches:
        for provider, block in zip(
            batch["provider"].to_pylist(), batch["block"], strict=True
        ):
            yield _Block(provider, memoryview(block.as_buffer()))


def _to_record_batch(**columns: np.ndarray | int) -> pa.RecordBatch:
    arrays = [
        np.ascontiguousarray(column)
        for column in np.broadcast_arrays(*columns.values())
    ]
    return pa.record_batch(arrays, names=list(columns))


def count_rough_values(batches: Batches) -> Batches:
    """Count rows by provider, feature and value, rounded to three significant digits to bound the histogram size."""
    for block in _unpack(batches):
        for feature, (values, ranks) in enumerate(
            zip(block.values, block.ranks, strict=True)
        ):
            scale = 10.0 ** (2 - np.floor(np.log10(np.maximum(np.abs(values), 1e-9))))
            rounded, group_idx = np.unique(
                np.round(values * scale) / scale, return_inverse=True
            )
            yield _to_record_batch(
                provider=block.provider,
                feature=feature,
                value=rounded,
                n=np.bincount(group_idx.take(ranks)),
            )


def count_held_out(batches: Batches, nodes: Sequence[Node]) -> Batches:
    """Count the outcomes of the held-out rows that reach each node."""
    counts = np.zeros((len(nodes), 2), np.int64)
    for block in _unpack(batches):
        for node_idx, rows in block.own(nodes, held_out=True):
            counts[node_idx] += np.bincount(block.success.take(rows), minlength=2)
    yield _to_record_batch(
        node=np.arange(len(nodes)), failures=counts[:, 0], successes=counts[:, 1]
    )


def count_bins(batches: Batches, nodes: Sequence[Node], bounds: BinBounds) -> Batches:
    """Count outcomes by node, feature and bin, omitting empty bins.

    Each node has one flat row of counters, two per feature bin, so a single ``bincount`` updates them all.
    """
    n_bins = 1 + np.max(
        [
            [len(edges) for edges in provider_bounds]
            for provider_bounds in bounds.values()
        ],
        axis=0,
    )
    offsets = np.cumsum(n_bins) - n_bins
    counts = np.zeros((len(nodes), 2 * n_bins.sum()), np.int64)
    for block in _unpack(batches):
        features = zip(
            offsets, bounds[block.provider], block.values, block.ranks, strict=True
        )
        row_bins = [
            (offset + np.searchsorted(edges, values)).take(ranks)
            for offset, edges, values, ranks in features
        ]
        counter_idx = np.ascontiguousarray(
            (2 * np.array(row_bins, np.int32) + block.success).T
        )
        for node_idx, rows in block.own(nodes):
            counts[node_idx] += np.bincount(
                counter_idx.take(rows, axis=0).ravel(), minlength=counts.shape[1]
            )
    counts = counts.reshape(len(nodes), -1, 2)
    node, bin_idx = np.nonzero(counts.any(axis=2))
    feature = np.repeat(np.arange(len(n_bins)), n_bins)[bin_idx]
    failures, successes = counts[node, bin_idx].T
    yield _to_record_batch(
        node=node,
        feature=feature,
        position=bin_idx - offsets[feature],
        failures=failures,
        successes=successes,
    )


def count_parts(
    batches: Batches, nodes: Sequence[Node], spans: Spans, parts: int
) -> Batches:
    """Divide each span into ``parts`` equal-width bins and count the outcomes in each non-empty bin."""
    edges = spans.edges(parts)
    counts = np.zeros((len(edges), parts, 2), np.int64)
    for block in _unpack(batches):
        for _, rows, span_idx, bin_idx in block.within(nodes, spans, edges):
            np.add.at(
                counts.reshape(-1),
                2 * (span_idx * parts + bin_idx) + block.success.take(rows),
                1,
            )
    span_idx, bin_idx = np.nonzero(counts.any(axis=2))
    failures, successes = counts[span_idx, bin_idx].T
    yield _to_record_batch(
        **spans.described(span_idx),
        position=bin_idx,
        failures=failures,
        successes=successes,
    )


def count_values(batches: Batches, nodes: Sequence[Node], spans: Spans) -> Batches:
    """Count outcomes by span and exact feature value."""
    for block in _unpack(batches):
        for feature, rows, span_idx, _ in block.within(nodes, spans, spans.edges(1)):
            keys, key_idx = np.unique(
                span_idx * BLOCK_ROWS + block.ranks[feature].take(rows),
                return_inverse=True,
            )
            counts = np.bincount(
                2 * key_idx + block.success.take(rows), minlength=2 * len(keys)
            )
            span_idx, rank = np.divmod(keys, BLOCK_ROWS)
            value = block.values[feature].take(rank)
            yield _to_record_batch(
                **spans.described(span_idx),
                position=value,
                failures=counts[0::2],
                successes=counts[1::2],
            )
