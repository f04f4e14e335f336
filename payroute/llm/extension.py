"""Extend window matches into maximal exact repeats by comparing a document's words with its sources.

A match is a run of windows whose hashes first occur consecutively in a single earlier document, the source.
Source text is fetched in pages to avoid shuffling a long document for a short quotation.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from payroute.llm.arrays import sizes_to_offsets
from payroute.llm.text import Words

PAGE_WORDS = 64
PAGE_KEY = ["source_block", "source_row", "page"]


class WindowMatches(NamedTuple):
    """A block's matches in word order, with their start offsets in the block and in the source documents."""

    start: np.ndarray
    n_windows: np.ndarray
    row: np.ndarray
    source_doc_id: np.ndarray
    source_start: np.ndarray
    source_block: np.ndarray
    source_row: np.ndarray

    def reach(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum number of words each match can cover before its start and from its start onward.

        A source cannot contain a window that first occurs in a later document, so the nearest such window
        bounds the extension.
        """
        ends = self.start + self.n_windows
        is_adjacent = (
            (self.start[1:] == ends[:-1]) & (self.row[1:] == self.row[:-1])
        ).tolist()
        source_ids = self.source_doc_id.tolist()
        leftmost = _find_span_starts(source_ids, is_adjacent)
        rightmost = (
            len(source_ids)
            - 1
            - _find_span_starts(source_ids[::-1], is_adjacent[::-1])[::-1]
        )
        max_before = np.minimum(self.start - self.start[leftmost], self.source_start)
        return max_before, ends[rightmost] + window_size - 1 - self.start

    def pages(self, window_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct ``PAGE_KEY`` values of all source pages the matches could extend into."""
        max_before, max_after = self.reach(window_size)
        starts = (self.source_start - max_before) // PAGE_WORDS
        ends = -(-(self.source_start + max_after) // PAGE_WORDS)
        source_keys, source_indices = np.unique(
            self.source_block << 32 | self.source_row, return_inverse=True
        )
        # Give each source a disjoint offset range so that all page intervals can be merged in one pass.
        stride = ends.max(initial=1)
        order = np.argsort(source_indices * stride + starts)
        starts = (source_indices * stride + starts)[order]
        ends = np.maximum.accumulate((source_indices * stride + ends)[order])
        starts[1:] = np.maximum(starts[1:], ends[:-1])
        offsets = sizes_to_offsets(ends - starts)
        source_indices, pages = divmod(
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts),
            stride,
        )
        return *divmod(source_keys[source_indices], 1 << 32), pages


def find_maximal_repeats(
    words: Words, matches: WindowMatches, pages: pa.Table, window_size: int
) -> np.ndarray:
    """Return repeats as a 4-row array: start offset in ``words``, length, source id and source start offset.

    Scanning left to right, each matched window not yet covered by a repeat is extended in both directions
    until the first mismatch with the source. The new repeat replaces any repeats it contains. False positive
    matches produce no output.
    """
    pages = pages.sort_by([(name, "ascending") for name in PAGE_KEY])
    source_words = Words(pages["payload"].to_pylist())
    tokens = words.kinds
    source_tokens = (
        pc.index_in(source_words.spellings, words.spellings)
        .fill_null(-1)
        .to_numpy()[source_words.kinds]
    )
    page_keys = list(zip(*(pages[name].to_pylist() for name in PAGE_KEY), strict=True))
    page_starts = dict(zip(page_keys, source_words.bounds[:-1].tolist(), strict=True))
    source_ends = {
        key[:2]: end
        for key, end in zip(page_keys, source_words.bounds[1:].tolist(), strict=True)
    }

    repeats, next_window = [], 0
    for match_row in np.column_stack([*matches, *matches.reach(window_size)]):
        (
            start,
            n_windows,
            _,
            source_doc_id,
            source_start,
            *source_key,
            max_before,
            max_after,
        ) = match_row.tolist()
        page, page_offset = divmod(source_start, PAGE_WORDS)
        shift = page_starts[*source_key, page] + page_offset - start
        low = start - max_before
        high = min(start + max_after, source_ends[*source_key] - shift)
        while (pos := max(start, next_window)) < start + n_windows:
            repeat_end = pos + _common_prefix_length(
                tokens[pos:high], source_tokens[pos + shift : high + shift]
            )
            next_window = max(pos, repeat_end - window_size) + 1
            if repeat_end - pos >= window_size:
                repeat_start = pos - _common_prefix_length(
                    tokens[low:pos][::-1],
                    source_tokens[low + shift : pos + shift][::-1],
                )
                while repeats and repeats[-1][0] >= repeat_start:
                    repeats.pop()
                repeats.append(
                    (
                        repeat_start,
                        repeat_end - repeat_start,
                        source_doc_id,
                        source_start + repeat_start - start,
                    )
                )
    return np.array(repeats, np.int64).reshape(-1, 4).T


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the common prefix length. Chunks grow exponentially to keep early mismatches cheap."""
    start = 0
    while start < len(left):
        stop = 4 * start + 256
        mismatches = left[start:stop] != right[start:stop]
        first_mismatch = int(mismatches.argmax())
        if mismatches[first_mismatch]:
            return start + first_mismatch
        start = stop
    return len(left)


def _find_span_starts(values: list[int], is_adjacent: list[bool]) -> np.ndarray:
    """For each value, return the leftmost index reachable through adjacent entries that do not exceed it."""
    starts = []
    for index, value in enumerate(values):
        while index and is_adjacent[index - 1] and values[index - 1] <= value:
            index = starts[index - 1]
        starts.append(index)
    return np.array(starts, np.int64)
