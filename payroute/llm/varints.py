"""Varint encoding for lists of small non-negative integers.

Each byte holds seven bits, least significant group first, and its top bit is the continuation flag.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

MORE, DIGITS = 0x80, 0x7F


def packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode lists of 32-bit integers, one binary value each. List ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    starts = np.zeros(len(values) + 1, np.int32)
    np.cumsum(sizes, out=starts[1:])
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        unfinished = np.flatnonzero(values > DIGITS)
        data[positions] = values & DIGITS
        values = values[unfinished] >> 7
        positions = positions[unfinished]
        data[positions] |= MORE
        positions += 1
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(starts[offsets]), pa.py_buffer(data)],
    )


def decode_varints(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``packed`` back into its flat integer values and list offsets."""
    _, offsets, data = encoded.buffers()
    offsets = np.frombuffer(offsets, np.int32)[encoded.offset :][: len(encoded) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    is_last_byte = data < MORE
    n_values_before = np.zeros(len(data) + 1, np.int32)
    np.cumsum(is_last_byte, out=n_values_before[1:])

    positions = np.flatnonzero(is_last_byte)
    values = data[positions].astype(np.int32)
    # Stepping back from the first varint wraps around to the last byte, which is safe because it also ends a varint.
    unfinished = np.flatnonzero(~is_last_byte[positions - 1])
    positions = positions[unfinished] - 1
    while len(unfinished):
        values[unfinished] = values[unfinished] << 7 | data[positions] & DIGITS
        remaining = np.flatnonzero(~is_last_byte[positions - 1])
        unfinished = unfinished[remaining]
        positions = positions[remaining] - 1
    return values, n_values_before[offsets - offsets[0]]
