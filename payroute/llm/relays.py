"""Butterfly-network routing from blocks to shards, combining records by key at each relay.

If every block wrote directly to every shard, a hot key would send one shard a message from every block,
and message batches would shrink to single records. Instead, sender and shard ids are written in a radix
of at most ``fan_out``, and each hop sets one digit to that of the target shard. The relay between two hops
merges records by key and copies each response back to all requesters. This limits every node's fan-in and
fan-out to ``fan_out``. With at most that many nodes, there is a single hop and no relay.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from payroute.llm.parcels import (
    MESSAGE_SCHEMA,
    ReceivedRecords,
    post,
    decode_messages,
    replies,
    build_replies,
)

# A block of a million records still yields over 100 records per message, and two hops connect 67 million blocks.
FAN_OUT = 8192


def added(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, firsts, axis=1)


@dataclass(frozen=True)
class Topic:
    """A record type: its key fields, its value fields and, optionally, the topic and fields of its response.

    ``combine`` receives the values sorted by key, one row per field, and the start offset of each key group.
    The lowest ``flag_bits`` of the first field are excluded from the key and passed to ``combine`` as an extra row.
    """

    name: str
    n_keys: int = 1
    n_values: int = 0
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray] = added
    flag_bits: int = 0
    answer: str | None = None
    n_answers: int = 0

    def merge(
        self, messages: pa.Table
    ) -> tuple[ReceivedRecords, np.ndarray, np.ndarray, np.ndarray]:
        """Merge records by key. Return the received records, their group indices, and the merged shards and fields."""
        received = decode_messages(messages, self.name, self.n_keys + self.n_values + 1)
        first_field, *other_fields, shards = received.fields
        keys = np.array(
            [shards, first_field >> self.flag_bits, *other_fields[: self.n_keys - 1]]
        )
        values = np.array(
            [*other_fields[self.n_keys - 1 :], first_field & (1 << self.flag_bits) - 1]
        )
        order = np.lexsort(keys[::-1])
        is_group_start = np.diff(keys[:, order], prepend=-1).any(axis=0)
        group_ids = np.empty_like(order)
        group_ids[order] = np.cumsum(is_group_start) - 1
        shards, first_field, *other_fields = keys[:, order[is_group_start]]
        *values, flags = self.combine(values[:, order], np.flatnonzero(is_group_start))
        return (
            received,
            group_ids,
            shards,
            np.array([first_field << self.flag_bits | flags, *other_fields, *values]),
        )


@dataclass(frozen=True)
class RelayNetwork:
    """A network of senders, relays and shards whose node ids have ``n_hops`` digits in base ``radix``."""

    radix: int
    n_hops: int

    @classmethod
    def joining(cls, n_nodes: int, fan_out: int = FAN_OUT) -> RelayNetwork:
        """Build a network for ``n_nodes`` senders and shards, minimizing the hop count and then the radix."""
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        n_hops = next(hops for hops in count(1) if fan_out**hops >= n_nodes)
        return cls(
            next(radix for radix in count(1) if radix**n_hops >= n_nodes), n_hops
        )

    def post(
        self,
        topic: Topic,
        sender: int,
        shards: np.ndarray,
        *fields: np.ndarray,
        hop: int = 0,
    ) -> pa.Table:
        """Build messages for the next hop. Until the last hop, each record carries its shard id's remaining digits."""
        shards = shards.astype(np.int64)
        remaining_digits = [shards // self.radix] if hop + 1 < self.n_hops else []
        return post(
            topic.name,
            sender,
            self._next_nodes(sender, shards, hop),
            *fields,
            *remaining_digits,
        )

    def replies(
        self,
        messages: pa.Table,
        topic: Topic,
        sender: int,
        shards: np.ndarray,
        hop: int = 0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and response values of the answered records that ``sender`` sent to ``shards``."""
        return replies(
            messages,
            topic.answer,
            self._next_nodes(sender, shards.astype(np.int64), hop),
            topic.n_answers,
        )

    def exchange(
        self,
        messages: DataFrame,
        topics: Sequence[Topic],
        shard_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Route ``messages`` to their shards, apply ``shard_fn``, and route its responses back to the original senders.

        Messages outside ``topics`` and their response topics keep their address.
        """
        hop_messages = [messages]
        for hop in range(1, self.n_hops):
            hop_messages.append(self._passed_on(hop_messages[-1], topics, hop))
        results = shard_fn(hop_messages.pop())
        request_topics = [topic for topic in topics if topic.answer]
        while hop_messages and request_topics:
            hop = len(hop_messages)
            results = self._passed_back(
                hop_messages.pop(), results, request_topics, hop
            )
        return results

    def _next_nodes(self, node: int, shards: np.ndarray, hop: int) -> np.ndarray:
        stride = self.radix**hop
        return node + (shards % self.radix - node // stride % self.radix) * stride

    def _passed_on(
        self, messages: DataFrame, topics: Sequence[Topic], hop: int
    ) -> DataFrame:
        def merge_and_forward(key: tuple, incoming: pa.Table) -> pa.Table:
            outgoing = [_exclude_topics(incoming, [topic.name for topic in topics])]
            for topic in topics:
                _, _, shards, fields = topic.merge(incoming)
                outgoing.append(
                    self.post(topic, key[0].as_py(), shards, *fields, hop=hop)
                )
            return pa.concat_tables(outgoing)

        return messages.groupBy("address").applyInArrow(
            merge_and_forward, MESSAGE_SCHEMA
        )

    def _passed_back(
        self, messages: DataFrame, results: DataFrame, topics: Sequence[Topic], hop: int
    ) -> DataFrame:
        def route_responses(
            key: tuple, requests: pa.Table, responses: pa.Table
        ) -> pa.Table:
            node = key[0].as_py()
            outgoing = [_exclude_topics(responses, [topic.answer for topic in topics])]
            for topic in topics:
                received, group_ids, shards, _ = topic.merge(requests)
                answered_groups, values = self.replies(
                    responses, topic, node, shards, hop
                )
                reply_idx = np.full(len(shards), -1)
                reply_idx[answered_groups] = np.arange(len(answered_groups))
                matched = np.flatnonzero(reply_idx[group_ids] >= 0)
                outgoing.append(
                    build_replies(
                        topic.answer,
                        node,
                        received,
                        matched,
                        *values[:, reply_idx[group_ids[matched]]],
                    )
                )
            return pa.concat_tables(outgoing)

        # The results share lineage with the messages. Re-alias their columns to avoid ambiguous references in Spark.
        grouped_responses = results.toDF(*results.columns).groupBy("address")
        return (
            messages.groupBy("address")
            .cogroup(grouped_responses)
            .applyInArrow(route_responses, MESSAGE_SCHEMA)
        )


def _exclude_topics(messages: pa.Table, topics: list[str]) -> pa.Table:
    return messages.filter(pc.invert(pc.is_in(messages["topic"], pa.array(topics))))
