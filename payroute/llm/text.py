"""Shared text utilities. All operators here define a word as a run of characters other than ASCII whitespace."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from payroute.llm.arrays import sizes_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def utf8(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty.

    ``bytes.split()`` splits the result into words and ``bytes.lower()`` lowercases A-Z.
    """
    return coalesce(col(column).cast("binary"), lit(b"")).alias(column)


class Words:
    """Dictionary-encoded words of a batch of texts, in text order.

    Text ``i`` spans words ``bounds[i]`` to ``bounds[i + 1]``. Word ``j`` is ``spellings[kinds[j]]``,
    so each distinct word only needs to be processed once.
    """

    def __init__(self, texts: Sequence[bytes]):
        data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self._starts = boundaries[::2].copy()
        self._text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self._starts, self._text_starts)

        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(boundaries[1::2] - self._starts)),
            pa.py_buffer(data[in_word]),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self._starts), buffers
        ).dictionary_encode()
        self.kinds = encoded.indices.to_numpy()
        self.spellings = encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each distinct word."""
        distinct_words = self.spellings.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )

    def byte_offset(self, text_index: int, word_index: int) -> int:
        """Return a word's byte offset in its text, or the text's length for the index just past its last word."""
        if word_index == self.bounds[text_index + 1]:
            return self._text_starts[text_index + 1] - self._text_starts[text_index] - 1
        return self._starts[word_index] - self._text_starts[text_index]


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int, column: str = "text"
) -> Iterator[pa.Table]:
    """Regroup a partition's rows into tables with about ``target_bytes`` in ``column``. Texts are never split."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        while batch.num_rows:
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch[column]).to_numpy() + 16
            )
            n_rows = min(
                np.searchsorted(cumulative_bytes, remaining_bytes) + 1, batch.num_rows
            )
            pending.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.Table.from_batches(pending)
