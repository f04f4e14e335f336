"""Pack tokenized documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

Each document fills as many full sequences as it can, and its remainder is buffered in a pool. Each further
sequence combines the longest buffered piece with the subset of others that minimizes unused capacity, found
exactly by bitset subset-sum dynamic programming. Each partition is packed independently as a stream,
so there is no shuffle and only the pool is held in memory.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched, chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payroute.llm.text import rebatch_by_bytes, utf8
from payroute.llm.tokenizing import ID_BYTES, TokenEncoder, ids_to_bytes

SEQUENCE_SCHEMA = """sequence_id bigint, n_tokens bigint, ids binary,
    pieces array<struct<doc_id bigint, row_id bigint, doc_tokens bigint, start bigint, length bigint, offset bigint>>"""
# Batch size in bytes, for both input text and output token ids.
BATCH_BYTES = 2 << 20
# Sequence ids reserved per row when a position column is given. Supports about a trillion rows.
IDS_PER_POSITION = 1 << 23


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at ``start``."""

    doc_id: int | None
    row_id: int
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int) -> Piece:
        return self._replace(
            start=self.start + start, ids=self.ids[start * ID_BYTES : end * ID_BYTES]
        )


def pack_documents(
    docs: DataFrame,
    encoder: TokenEncoder,
    end_id: int,
    capacity: int = 2048,
    max_slack: int = 16,
    pad_id: int = 0,
    pool_sequences: int = 1024,
    position: str | None = None,
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``n_tokens``, ``ids`` (four bytes each) and ``pieces``.

    Every document ends with ``end_id``, and each token belongs to exactly one piece. A piece records its
    document, its ``start`` in that document and its ``offset`` in the sequence. ``ids`` is padded to ``capacity``
    unless ``n_tokens`` is a power of two. A piece that fits in a sequence is split only to fill one that would
    otherwise have more than ``max_slack`` unused slots, so only a partition's last sequence can exceed that limit.
    The pool buffers ``pool_sequences`` sequences' worth of tokens; equal-length pieces are used in FIFO order.

    ``position`` optionally names a column with each row's zero-based read order, which is used as ``row_id``.
    Sequence ids then follow that order, except for reordering within the pool. Each run of consecutive positions
    in a partition is packed separately, so runs should be long.

    Null and empty texts produce only the end id, and long texts are never truncated. Duplicate rows are each
    packed and are distinguished by their pieces' ``row_id``; null ids stay null. Other columns are
    ignored, and empty input returns no rows. Sequence ids are unique, and consecutive within a run.
    """
    if capacity < 1 or pool_sequences < 1 or max_slack < 0:
        raise ValueError(
            "capacity and pool_sequences must be positive, and max_slack must not be negative"
        )
    schema = StructType.fromDDL(SEQUENCE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    end_bytes = ids_to_bytes([end_id])
    pad_bytes = ids_to_bytes([pad_id])

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            doc_ids, row_ids, texts = batch.to_pydict().values()
            for doc_id, row_id, ids in zip(
                doc_ids, row_ids, encoder.encode(texts), strict=True
            ):
                yield Piece(
                    doc_id, row_id, len(ids) // ID_BYTES + 1, 0, ids + end_bytes
                )

    def build_row(pieces: list[Piece]) -> dict:
        *offsets, n_tokens = accumulate((piece.length for piece in pieces), initial=0)
        padding = pad_bytes * (0 if n_tokens.bit_count() == 1 else capacity - n_tokens)
        layout = [
            (*piece[:-1], piece.length, offset)
            for piece, offset in zip(pieces, offsets, strict=True)
        ]
        return {
            "n_tokens": n_tokens,
            "ids": b"".join(piece.ids for piece in pieces) + padding,
            "pieces": layout,
        }

    def build_sequences(documents: Iterator[Piece]) -> Iterator[dict]:
        for _, run in groupby(
            enumerate(documents), lambda entry: entry[1].row_id - entry[0]
        ):
            _, first_document = next(run)
            first_id = first_document.row_id * (IDS_PER_POSITION if position else 1)
            run_documents = chain([first_document], (document for _, document in run))
            sequences = fill_sequences(
                run_documents, capacity, max_slack, pool_sequences * capacity
            )
            yield from (
                {"sequence_id": sequence_id, **build_row(pieces)}
                for sequence_id, pieces in enumerate(sequences, first_id)
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(
            build_sequences(tokenize_batches(batches)),
            max(1, BATCH_BYTES // ID_BYTES // capacity),
        ):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    row_id = col(position).cast("bigint") if position else monotonically_increasing_id()
    input_df = docs.select(col("doc_id").cast("bigint"), row_id.alias("row_id"), utf8())
    return (
        input_df.sortWithinPartitions("row_id") if position else input_df
    ).mapInArrow(pack_partition, schema)


def fill_sequences(
    documents: Iterable[Piece], capacity: int, max_slack: int, pool_tokens: int
) -> Iterator[list[Piece]]:
    """Pack a stream of whole documents, yielding the pieces of each sequence."""
    pool = _PiecePool()
    for document in documents:
        for start in range(0, document.length, capacity):
            piece = document.part(start, start + capacity)
            if piece.length == capacity:
                yield [piece]
            else:
                pool.add(piece)
        while pool.n_tokens > pool_tokens:
            yield pool.next_sequence(capacity, max_slack)
    while pool.n_tokens:
        yield pool.next_sequence(capacity, max_slack)


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> dict[int, int]:
    """Return how many to select from each ``(length, count)`` pair to maximize the total within ``capacity``.

    Bit ``s`` of a DP row is set if a subset of the lengths so far sums to ``s``. The search stops at the first
    exact fit. Backtracking selects as few of the later lengths as possible, so pass the longest first.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    dp_rows = []
    for length, count in length_counts:
        dp_rows.append((length, reachable))
        for _ in range(min(count, capacity // length)):
            reachable |= reachable << length & capacity_mask
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected_counts = {}
    for length, reachable_before in reversed(dp_rows):
        while not reachable_before >> total & 1:
            total -= length
            selected_counts[length] = selected_counts.get(length, 0) + 1
    return selected_counts


class _PiecePool:
    """A buffer of pieces not yet packed, indexed by length."""

    def __init__(self):
        self.n_tokens = 0
        self._pieces: dict[int, deque[Piece]] = {}
        self._lengths: list[int] = []

    def add(self, piece: Piece) -> None:
        if piece.length not in self._pieces:
            self._pieces[piece.length] = deque()
            insort(self._lengths, piece.length)
        self._pieces[piece.length].append(piece)
        self.n_tokens += piece.length

    def next_sequence(self, capacity: int, max_slack: int) -> list[Piece]:
        pieces = [self._take(self._lengths[-1])]
        slack = capacity - pieces[0].length
        candidate_lengths = reversed(
            self._lengths[: bisect_right(self._lengths, slack)]
        )
        for length, count in solve_subset_sum(
            ((length, len(self._pieces[length])) for length in candidate_lengths), slack
        ).items():
            pieces += [self._take(length) for _ in range(count)]
            slack -= length * count
        if slack > max_slack and self._lengths:
            longest = self._take(self._lengths[-1])
            pieces.append(longest.part(0, slack))
            self.add(longest.part(slack, longest.length))
        return pieces

    def _take(self, length: int) -> Piece:
        piece = self._pieces[length].popleft()
        if not self._pieces[length]:
            del (
                self._pieces[length],
                self._lengths[bisect_right(self._lengths, length) - 1],
            )
        self.n_tokens -= length
        return piece
