"""Deduplicate passages across documents using fixed-block anchors, keeping the earliest document's copy.

Every document is split into non-overlapping anchors of half a window, so every window contains a complete
anchor (Bentley and McIlroy, 1999). Each block of documents is then processed in three steps:

1. Probe: look up every anchor-length n-gram among the anchors of all documents.
   Short hashes are sufficient here, since a false positive only costs a little extra work.
2. Trace: for each full window around a hit, select the earliest document that contains both the anchor and
   the window. One source per window is enough, which avoids an all-pairs comparison.
3. Extend: fetch the source pages around each hit and extend it word by word into a maximal exact repeat.
   Only these verified repeats are removed, so a hash collision can never remove the wrong word.

Each block emits a key once and relays merge keys across blocks, so even a passage shared by a third of the
corpus causes no shard skew. Sources are matched on a 56-bit hash within a shard chosen by a second hash. About
one window in 10 ** 11 gets a false source, and is missed unless another window finds the enclosing repeat.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from payroute.llm.arrays import MIX_MULTIPLIERS, sizes_to_offsets, lookup_indices, mix64
from payroute.llm.blocks import (
    BLOCK_BYTES,
    partition_into_blocks,
    with_shuffle_cleanup,
    explode_copies,
)
from payroute.llm.extension import (
    PAGE_KEY,
    PAGE_WORDS,
    WindowMatches,
    find_maximal_repeats,
)
from payroute.llm.parcels import (
    MESSAGE_SCHEMA,
    filter_by_topic,
    post,
    decode_messages,
    build_replies,
)
from payroute.llm.relays import FAN_OUT, RelayNetwork, Topic
from payroute.llm.text import Words
from payroute.runtime import StagedTable

# Flags in a key's lowest bits: the n-gram occurs in several of the sender's documents; it is an anchor there.
IS_SHARED, IS_ANCHOR = 1, 2
STARTS, HITS, PAGES = "starts", "hits", "pages"

PAGE_KEY_SCHEMA = ", ".join(f"{name} bigint" for name in PAGE_KEY)
REPEAT_FIELDS = ("start", "length", "source_doc_id", "source_start")
RESULT_SCHEMA = f"""doc_id bigint, copies bigint, text binary, n_words bigint, n_removed bigint,
    repeats array<struct<{", ".join(f"{name} bigint" for name in REPEAT_FIELDS)}>>"""


def _merge_flags(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduceat(values, firsts, axis=1) | IS_SHARED * (
        np.diff(firsts, append=values.shape[1]) > 1
    )


def _select_first_occurrence(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    group_keys = np.repeat(firsts, np.diff(firsts, append=values.shape[1]))
    earliest_idx = np.lexsort((*values[-2::-1], group_keys))[firsts]
    return np.vstack([values[:-1, earliest_idx], _merge_flags(values[-1:], firsts)])


PROBES = Topic("probes", combine=_merge_flags, flag_bits=2, answer="anchored")
# A window's location is its document id, its word offset in that document, and the document's block and row.
WINDOWS = Topic(
    "windows",
    n_values=4,
    combine=_select_first_occurrence,
    flag_bits=1,
    answer="sources",
    n_answers=4,
)


def remove_repeats(
    docs: DataFrame,
    window: int = 13,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
    word_hash_bits: int = 64,
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``n_words``, ``n_removed`` and ``repeats``.

    A word and its trailing whitespace are removed if it is part of ``window`` consecutive words that also occur
    in a document with a smaller id. Windows are matched on the original input, and all other bytes are
    preserved. Each repeat has a ``start`` and ``length`` in words; ``source_doc_id`` and ``source_start`` locate
    the same words in the earliest document containing one of its windows. Repeats cannot be extended at either
    end. They can overlap, but are never nested.

    Null texts stay null and have no words, and texts are never truncated. Rows with the same id are not
    deduplicated against each other, and rows with a null id are neither modified nor used as a source.
    Other columns are ignored, and empty input returns no rows. ``block_bytes`` and ``fan_out`` only affect
    performance. Lowering ``word_hash_bits`` adds collisions, which can cause false negatives but no false positives.
    """
    if window < 1 or not 1 <= word_hash_bits <= 64:
        raise ValueError(
            "the window must hold at least one word, and a word's hash 1 to 64 bits"
        )
    texts, n_blocks = partition_into_blocks(docs, block_bytes)
    search = _RepeatSearch(
        window, n_blocks, RelayNetwork.joining(n_blocks, fan_out), word_hash_bits
    )
    candidates = StagedTable(search.trace(with_shuffle_cleanup(texts))).read(
        docs.sparkSession
    )
    return explode_copies(search.extend(texts, candidates)).withColumn(
        "text", col("text").cast("string")
    )


@dataclass(frozen=True)
class _RepeatSearch:
    window: int
    n_shards: int
    network: RelayNetwork
    word_hash_bits: int

    def trace(self, texts: DataFrame) -> DataFrame:
        """For each block's ``address``, return a message with its hits and one row per source page it needs."""

        def emit_probes(rows: pa.Table) -> pa.Table:
            return _DocumentBlock(rows, self).probe()

        def emit_windows(rows: pa.Table, anchor_matches: pa.Table) -> pa.Table:
            return _DocumentBlock(rows, self).widen(anchor_matches)

        def emit_hits(rows: pa.Table, sources: pa.Table) -> pa.Table:
            return _DocumentBlock(rows, self).trace(sources)

        def query(
            requests: DataFrame,
            topic: Topic,
            handler: Callable[[tuple, pa.Table], pa.Table],
        ) -> DataFrame:
            return self.network.exchange(
                requests,
                [topic],
                lambda df: df.groupBy("address").applyInArrow(handler, MESSAGE_SCHEMA),
            )

        blocks = texts.groupBy("block")
        matches = query(
            blocks.applyInArrow(emit_probes, MESSAGE_SCHEMA), PROBES, _look_up_anchors
        )
        sources = query(
            blocks.cogroup(matches.groupBy("address")).applyInArrow(
                emit_windows, MESSAGE_SCHEMA
            ),
            WINDOWS,
            _find_earliest,
        )
        return blocks.cogroup(sources.groupBy("address")).applyInArrow(
            emit_hits, f"{MESSAGE_SCHEMA}, {PAGE_KEY_SCHEMA}"
        )

    def extend(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        """Extend hits into maximal repeats and remove them, returning rows with ``RESULT_SCHEMA``.

        Each page is extracted once by its source block, then replicated to all requesting blocks by a join.
        """

        def deduplicate_block(rows: pa.Table, messages: pa.Table) -> pa.Table:
            return _DocumentBlock(rows, self).cut(messages)

        blocks = texts.groupBy("block")
        page_requests = candidates.where(col("topic") == PAGES).drop("payload")
        requests_by_source = (
            page_requests.select(PAGE_KEY).distinct().groupBy("source_block")
        )
        pages = blocks.cogroup(requests_by_source).applyInArrow(
            _extract_pages, f"{PAGE_KEY_SCHEMA}, payload binary"
        )
        messages = candidates.where(col("topic") == HITS).unionByName(
            page_requests.join(pages.hint("merge"), PAGE_KEY)
        )
        return blocks.cogroup(messages.groupBy("address")).applyInArrow(
            deduplicate_block, RESULT_SCHEMA
        )


def _look_up_anchors(key: tuple, parcels: pa.Table) -> pa.Table:
    """Reply to the probes that match an anchor and occur in more than one document."""
    probes = decode_messages(parcels, PROBES.name, 1)
    hashes = probes.fields[0] >> 2
    flags = probes.fields[0] & 3
    probe_idx, anchor_idx = lookup_indices(hashes[flags & IS_ANCHOR > 0], hashes)
    in_multiple_docs = (np.bincount(anchor_idx)[anchor_idx] > 1) | (
        flags[probe_idx] & IS_SHARED > 0
    )
    return build_replies(
        PROBES.answer, key[0].as_py(), probes, probe_idx[in_multiple_docs]
    )


def _find_earliest(key: tuple, parcels: pa.Table) -> pa.Table:
    """Reply with each window's earliest location, unless that is known to be the sender's only occurrence."""
    windows = decode_messages(parcels, WINDOWS.name, 5)
    hashes = windows.fields[0] >> 1
    is_shared = windows.fields[0] & IS_SHARED > 0
    locations = windows.fields[1:]
    order = np.lexsort(locations[2::-1])
    earliest_idx = order[lookup_indices(hashes[order], hashes)[1]]
    duplicate_idx = np.flatnonzero(
        (earliest_idx != np.arange(len(earliest_idx))) | is_shared
    )
    sources = build_replies(
        WINDOWS.answer,
        key[0].as_py(),
        windows,
        duplicate_idx,
        *locations[:, earliest_idx[duplicate_idx]],
    )
    return pa.concat_tables([sources, filter_by_topic(parcels, STARTS)])


def _sort_by_doc_id(rows: pa.Table) -> pa.Table:
    return rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _extract_pages(rows: pa.Table, wanted: pa.Table) -> pa.Table:
    """Extract the ``wanted`` pages from a block's texts, skipping pages past the end of their text."""
    source_rows, text_idx = np.unique(
        wanted["source_row"].to_numpy(), return_inverse=True
    )
    texts = _sort_by_doc_id(rows)["text"].take(source_rows).to_pylist()
    words = Words(texts)
    starts = words.bounds[text_idx] + wanted["page"].to_numpy() * PAGE_WORDS
    ends = np.minimum(starts + PAGE_WORDS, words.bounds[text_idx + 1])
    spans = np.column_stack([text_idx, starts, ends])[starts < ends].tolist()
    pages = [
        texts[i][words.byte_offset(i, start) : words.byte_offset(i, end)]
        for i, start, end in spans
    ]
    return wanted.filter(pa.array(starts < ends)).append_column(
        "payload", pa.array(pages, pa.binary())
    )


class _DocumentBlock:
    """A block of documents sorted by id. Positions are word offsets into the concatenated texts."""

    def __init__(self, rows: pa.Table, search: _RepeatSearch):
        self.rows = _sort_by_doc_id(rows)
        self.search = search
        self.number = rows["block"][0].as_py()
        self.window = search.window
        self.anchor = (search.window + 1) // 2
        self.network = search.network
        self.doc_ids = self.rows["doc_id"].fill_null(0).to_numpy()
        self.words = Words(self.rows["text"].fill_null(b"").to_pylist())

        word_counts = np.diff(self.words.bounds).astype(np.int32)
        self.row = np.repeat(np.arange(len(word_counts), dtype=np.int32), word_counts)
        self.words_before = (
            np.arange(len(self.row)) - self.words.bounds[self.row]
        ).astype(np.int32)
        self.words_left = (word_counts * self.rows["doc_id"].is_valid().to_numpy())[
            self.row
        ] - self.words_before

    @cached_property
    def hashes(self) -> np.ndarray:
        return (self.words.hashes() >> 64 - self.search.word_hash_bits)[
            self.words.kinds
        ]

    def probe(self) -> pa.Table:
        starts, hashes, inverse = self._probes()
        flags = np.zeros(len(hashes), np.uint64)
        flags[inverse[self.words_before[starts] % self.anchor == 0]] = IS_ANCHOR
        representative_row = np.empty(len(hashes), np.int32)
        representative_row[inverse] = self.row[starts]
        flags[inverse[representative_row[inverse] != self.row[starts]]] |= IS_SHARED
        return self.network.post(
            PROBES, self.number, self._shards_of(hashes), hashes >> 33 << 2 | flags
        )

    def widen(self, anchor_matches: pa.Table) -> pa.Table:
        """Emit a lookup request for every window around a hit, plus the window starts for the trace step."""
        starts, hashes, inverse = self._probes()
        is_hit = np.zeros(len(hashes), bool)
        is_hit[
            self.network.replies(
                anchor_matches, PROBES, self.number, self._shards_of(hashes)
            )[0]
        ] = True
        starts = starts[is_hit[inverse]]
        covers_hit = np.zeros(len(self.row), bool)
        for shift in range(self.window - self.anchor + 1):
            covers_hit[starts[self.words_before[starts] >= shift] - shift] = True
        starts = np.flatnonzero(covers_hit & (self.words_left >= self.window))

        hashes, shards, first_positions, _ = self._windows(starts)
        requests = self.network.post(
            WINDOWS,
            self.number,
            shards,
            hashes >> 8 << 1,
            *self._places(first_positions),
        )
        return pa.concat_tables(
            [requests, post(STARTS, self.number, self.number, starts)]
        )

    def trace(self, responses: pa.Table) -> pa.Table:
        """Merge consecutive windows found in an earlier document into hits, and list the pages needed to extend them."""
        starts = decode_messages(responses, STARTS, 1).fields[0]
        _, shards, first_positions, inverse = self._windows(starts)
        sources = self._places(first_positions)
        answered_idx, earlier_sources = self.network.replies(
            responses, WINDOWS, self.number, shards
        )
        sources[:, answered_idx] = earlier_sources
        is_duplicate = sources[0, inverse] < self.doc_ids[self.row[starts]]
        starts = starts[is_duplicate]
        sources = sources[:, inverse[is_duplicate]]

        # Within one hit, the row and the source are constant, and both start offsets advance by one word.
        is_run_start = np.ones(len(starts), bool)
        is_run_start[1:] = (np.diff(starts) != 1) | (np.diff(self.row[starts]) != 0)
        for field, step in zip(sources, (0, 1, 0, 0), strict=True):
            is_run_start[1:] |= np.diff(field) != step
        run_idx = np.flatnonzero(is_run_start)
        hits = WindowMatches(
            starts[run_idx],
            np.diff(run_idx, append=len(starts)),
            self.row[starts[run_idx]],
            *sources[:, run_idx],
        )
        page_keys = dict(zip(PAGE_KEY, hits.pages(self.window), strict=True))
        addresses = np.full(len(page_keys["page"]), self.number)
        page_requests = pa.table(
            {
                "topic": pa.repeat(PAGES, len(addresses)),
                "address": addresses,
                **page_keys,
            }
        )
        return pa.concat_tables(
            [post(HITS, self.number, self.number, *hits), page_requests],
            promote_options="default",
        )

    def cut(self, messages: pa.Table) -> pa.Table:
        hits = WindowMatches(
            *decode_messages(messages, HITS, len(WindowMatches._fields)).fields
        )
        starts, lengths, *sources = find_maximal_repeats(
            self.words, hits, filter_by_topic(messages, PAGES), self.window
        )
        texts, n_removed = self._without(starts, lengths)
        fields = [self.words_before[starts].astype(np.int64), lengths, *sources]
        row_offsets = sizes_to_offsets(
            np.bincount(self.row[starts], minlength=len(texts))
        ).astype(np.int32)
        return pa.table(
            {
                "doc_id": self.rows["doc_id"],
                "copies": self.rows["copies"],
                "text": pa.array(texts, pa.binary()),
                "n_words": np.diff(self.words.bounds),
                "n_removed": n_removed,
                "repeats": pa.ListArray.from_arrays(
                    row_offsets, pa.StructArray.from_arrays(fields, REPEAT_FIELDS)
                ),
            }
        )

    def _places(self, positions: np.ndarray) -> np.ndarray:
        rows = self.row[positions]
        return np.array(
            [
                self.doc_ids[rows],
                self.words_before[positions],
                np.full(len(rows), self.number),
                rows,
            ]
        )

    def _probes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start positions, distinct hashes and inverse indices of all anchor-length n-grams."""
        starts = np.flatnonzero(self.words_left >= self.anchor)
        return starts, *np.unique(
            self._rolling_hashes(starts, self.anchor, MIX_MULTIPLIERS[0]),
            return_inverse=True,
        )

    def _windows(
        self, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the hashes, shards, first positions and inverse indices of the distinct windows at ``starts``."""
        hashes = self._rolling_hashes(starts, self.window, MIX_MULTIPLIERS[0])
        hashes, first_idx, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        shards = self._shards_of(
            self._rolling_hashes(starts[first_idx], self.window, MIX_MULTIPLIERS[1])
        )
        return hashes, shards, starts[first_idx], inverse

    def _rolling_hashes(
        self, starts: np.ndarray, n_words: int, multiplier: np.uint64
    ) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(n_words):
            hashes *= multiplier
            hashes += self.hashes[offset:][starts]
        return mix64(hashes)

    def _shards_of(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.astype(np.uint32) % self.search.n_shards

    def _without(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[list[bytes | None], np.ndarray]:
        """Return the texts with the given spans removed, and the number of words removed from each."""
        texts = self.rows["text"].to_pylist()
        n_removed = np.zeros(len(texts), np.int64)
        segments_by_row = {}
        resume_offsets = {}
        prev_end = 0
        for row, start, end in np.column_stack(
            [self.row[starts], starts, starts + lengths]
        ).tolist():
            start, prev_end = max(start, prev_end), end
            n_removed[row] += end - start
            segments_by_row.setdefault(row, []).append(
                texts[row][
                    resume_offsets.get(row, 0) : self.words.byte_offset(row, start)
                ]
            )
            resume_offsets[row] = self.words.byte_offset(row, end)
        for row, segments in segments_by_row.items():
            texts[row] = b"".join([*segments, texts[row][resume_offsets[row] :]])
        return texts, n_removed
