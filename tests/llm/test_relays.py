from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from payroute.llm.arrays import distinct, sum_by_group
from payroute.llm.parcels import MESSAGE_SCHEMA, post, decode_messages, build_replies
from payroute.llm.relays import RelayNetwork, Topic

COUNTS = Topic("counts", n_values=1, answer="totals", n_answers=1)


@pytest.mark.parametrize(
    ("n_nodes", "expected"),
    [
        (1, (1, 1)),
        (8192, (8192, 1)),
        (8193, (91, 2)),
        (2**24, (4096, 2)),
        (10**9, (1000, 3)),
    ],
)
def test_network_uses_minimum_hops_for_fan_out(n_nodes, expected):
    assert RelayNetwork.joining(n_nodes) == RelayNetwork(*expected)


@pytest.mark.parametrize(("n_nodes", "fan_out"), [(20, 20), (400, 20), (300, 7)])
def test_hot_key_causes_no_skew_and_all_senders_receive_totals(spark, n_nodes, fan_out):
    network = RelayNetwork.joining(n_nodes, fan_out)
    rng = np.random.default_rng(1)
    keys_by_node = [
        np.unique([3, *rng.integers(-2000, 2000, 30)]) for _ in range(n_nodes)
    ]
    requests = [
        network.post(COUNTS, node, keys % n_nodes, keys, np.full(len(keys), node))
        for node, keys in enumerate(keys_by_node)
    ]
    assert max(map(len, requests)) <= fan_out

    def aggregate_odd_keys(key: tuple, messages: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        counts = decode_messages(messages, COUNTS.name, 2)
        unique_keys, group_ids = distinct(counts.fields[0])
        odd_indices = np.flatnonzero(
            (counts.fields[0] % 2 == 1) & (counts.fields[0] % n_nodes == shard)
        )
        totals = build_replies(
            COUNTS.answer,
            shard,
            counts,
            odd_indices,
            sum_by_group(group_ids, counts.fields[1], len(unique_keys))[
                group_ids[odd_indices]
            ],
        )
        return pa.concat_tables(
            [totals, post("load", shard, shard, np.array([len(messages)]))]
        )

    messages_df = spark.createDataFrame(pa.concat_tables(requests))
    replies = network.exchange(
        messages_df,
        [COUNTS],
        lambda df: df.groupBy("address").applyInArrow(
            aggregate_odd_keys, MESSAGE_SCHEMA
        ),
    )
    replies = replies.toArrow()
    assert decode_messages(replies, "load", 1).fields.max() <= fan_out

    expected_totals = Counter()
    for node, keys in enumerate(keys_by_node):
        expected_totals.update(dict.fromkeys(keys.tolist(), node))
    for node, keys in enumerate(keys_by_node):
        answered, (actual_totals,) = network.replies(
            replies.filter(pc.field("address") == node), COUNTS, node, keys % n_nodes
        )
        assert dict(zip(keys[answered], actual_totals, strict=True)) == {
            key: expected_totals[key] for key in keys if key % 2
        }
