"""Pack many small integer records into one Spark row.

Operators that shuffle one record per word would spend most of their disk and time on row overhead. A
message holds all records that one group sends to another, encoded as varints, and Spark shuffles
messages by ``address``. Encoding is vectorised across messages, so even when there are so many
addresses that each message holds one record, the cost is that of an ordinary row.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MESSAGE_SCHEMA = "topic string, address bigint, sender bigint, payload binary"

# Number of values encoded or decoded at a time, sized to keep all intermediate arrays in the CPU cache.
SLICE_SIZE = 1 << 16


class ReceivedRecords(NamedTuple):
    """Decoded records of one topic: each record's sender, its index in that sender's message, and one array per field."""

    senders: np.ndarray
    places: np.ndarray
    fields: np.ndarray


def post(
    topic: str,
    sender: int,
    addresses: np.ndarray | int,
    keys: np.ndarray,
    *values: np.ndarray,
) -> pa.Table:
    """Build one message per address. Keys are delta-encoded, so they compress best in ascending order."""
    order, receivers, group_starts = _group_by_address(
        np.broadcast_to(addresses, keys.shape)
    )
    records = np.stack((keys, *values), axis=1, dtype=np.int64, casting="unsafe").take(
        order, axis=0
    )
    first_keys = records[group_starts, 0]
    records[1:, 0] -= records[:-1, 0]
    records[group_starts, 0] = first_keys
    return pa.table(
        {
            "topic": pa.repeat(topic, len(group_starts)),
            "address": receivers,
            "sender": np.full(len(group_starts), sender, np.int64),
            "payload": pack_varints(
                records.ravel(), np.append(group_starts, len(keys)) * records.shape[1]
            ),
        }
    )


def decode_messages(messages: pa.Table, topic: str, n_fields: int) -> ReceivedRecords:
    """Decode the messages of a topic. Record order is independent of arrival order."""
    senders, record_counts, fields = _unpack_messages(messages, topic, n_fields)
    positions = np.arange(fields.shape[1])
    positions -= np.repeat(np.cumsum(record_counts) - record_counts, record_counts)
    return ReceivedRecords(np.repeat(senders, record_counts), positions, fields)


def build_replies(
    topic: str,
    sender: int,
    requests: ReceivedRecords,
    indices: np.ndarray,
    *values: np.ndarray,
) -> pa.Table:
    """Build replies carrying ``values`` for the requests at ``indices``, without repeating their keys."""
    return post(
        topic, sender, requests.senders[indices], requests.places[indices], *values
    )


def replies(
    messages: pa.Table, topic: str, addresses: np.ndarray, n_values: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the records sent to ``addresses`` that received a reply, and the reply values."""
    senders, record_counts, fields = _unpack_messages(messages, topic, 1 + n_values)
    order, receivers, group_starts = _group_by_address(addresses)
    return (
        order[
            np.repeat(group_starts[np.searchsorted(receivers, senders)], record_counts)
            + fields[0]
        ],
        fields[1:],
    )


def filter_by_topic(messages: pa.Table, topic: str) -> pa.Table:
    return messages.filter(pc.equal(messages["topic"], topic))


def pack_varints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode 64-bit integers as varints, returning one byte string per segment delimited by ``bounds``.

    Each byte holds seven data bits. Unlike in LEB128, the high bit marks the first byte of a value.
    """
    chunks = []
    offsets = np.empty(len(bounds), np.int64)
    n_bytes = 0
    for slice_start in range(0, len(values) + 1, SLICE_SIZE):
        data, value_offsets = _encode_varints(
            values[slice_start : slice_start + SLICE_SIZE].view(np.uint64)
        )
        bounds_slice = slice(
            *np.searchsorted(bounds, [slice_start, slice_start + SLICE_SIZE])
        )
        offsets[bounds_slice] = (
            n_bytes + value_offsets[bounds[bounds_slice] - slice_start]
        )
        chunks.append(data)
        n_bytes += len(data)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.concatenate(chunks))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def unpack_varints(payloads: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode payloads back into the values and bounds passed to ``pack_varints``."""
    combined = payloads.cast(pa.large_binary()).combine_chunks()
    offsets = np.frombuffer(
        combined.buffers()[1], np.int64, len(combined) + 1, 8 * combined.offset
    )
    data = np.frombuffer(combined.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    value_offsets = np.flatnonzero(np.append(data > 127, True))
    bounds = np.searchsorted(value_offsets, offsets - offsets[0])
    # Decode in place: each slice of values overwrites its own offsets.
    values = value_offsets[:-1]
    for start in range(0, len(values), SLICE_SIZE):
        values[start : start + SLICE_SIZE] = _decode_varints(
            data, value_offsets[start : start + SLICE_SIZE + 1]
        )
    return values, bounds


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and each value's start offset, followed by the final end offset."""
    offsets = np.ones(len(values) + 1, np.int64)
    offsets[0], sizes = 0, offsets[1:]
    pending = np.flatnonzero(values > 127)
    remaining_bits = values.take(pending) >> 7
    continuation_bytes = []
    while len(pending):
        sizes[pending] = len(continuation_bytes) + 2
        continuation_bytes.append((pending, remaining_bits.astype(np.uint8) & 127))
        unfinished = np.flatnonzero(remaining_bits > 127)
        pending = pending.take(unfinished)
        remaining_bits = remaining_bits.take(unfinished) >> 7

    offsets = np.cumsum(offsets)
    data = np.empty(offsets[-1], np.uint8)
    data[offsets[:-1]] = values.astype(np.uint8) | 128
    for byte_index, (pending, byte_values) in enumerate(continuation_bytes, 1):
        data[byte_index:][offsets.take(pending)] = byte_values
    return data, offsets


def _decode_varints(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sizes = np.diff(offsets).astype(np.uint8)
    values = (data.take(offsets[:-1]) & 127).astype(np.int64)
    pending, byte_index = np.flatnonzero(sizes > 1), 1
    while len(pending):
        values[pending] |= (
            data[byte_index:].take(offsets.take(pending)).astype(np.int64)
            << 7 * byte_index
        )
        byte_index += 1
        pending = pending.take(np.flatnonzero(sizes.take(pending) > byte_index))
    return values


def _unpack_messages(
    messages: pa.Table, topic: str, n_fields: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a topic's senders in ascending order, the record count of each message, and the decoded fields."""
    topic_messages = filter_by_topic(messages, topic).sort_by("sender")
    values, bounds = unpack_varints(topic_messages["payload"])
    fields = values.reshape(-1, n_fields).T
    starts = bounds[:-1] // n_fields
    record_counts = np.diff(bounds) // n_fields
    prefix_sums = np.cumsum(fields[0])
    np.subtract(
        prefix_sums,
        np.repeat(prefix_sums[starts] - fields[0, starts], record_counts),
        out=fields[0],
    )
    return topic_messages["sender"].to_numpy(), record_counts, fields


def _group_by_address(
    addresses: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return stable sort indices, the distinct addresses, and each address's start offset in sorted order."""
    # NumPy uses radix sort for narrow integer types, which is several times faster.
    downcast = addresses.astype(np.min_scalar_type(addresses.max(initial=0)))
    order = np.argsort(downcast, kind="stable")
    sorted_addresses = downcast.take(order)
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = sorted_addresses[1:] != sorted_addresses[:-1]
    return (
        order,
        sorted_addresses[is_group_start].astype(np.int64),
        np.flatnonzero(is_group_start),
    )
