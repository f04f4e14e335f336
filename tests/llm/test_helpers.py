"""Tests for message passing, tokenization, block partitioning and connected components."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import strategies as st

from payroute.llm.blocks import partition_into_blocks, explode_copies
from payroute.llm.components import connected_components
from payroute.llm.parcels import (
    SLICE_SIZE,
    pack_varints,
    post,
    decode_messages,
    replies,
    build_replies,
    unpack_varints,
)
from payroute.llm.text import Words, rebatch_by_bytes
from payroute.runtime import create_small_dataframe
from tests.llm import corpus
from tests.support import assert_same_rows

HYPOTHESIS_SETTINGS = hypothesis.settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)
int64_values = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)


@HYPOTHESIS_SETTINGS
@hypothesis.given(
    st.lists(
        st.tuples(st.sampled_from([0, 1, 255, 256, 70_000]), int64_values, int64_values)
    )
)
def test_routes_records_by_address_and_matches_replies_to_requests(records):
    addresses, keys, values = np.array(records, np.int64).reshape(-1, 3).T
    requests = post("ask", 5, addresses, keys, values)
    message_tables = [requests]
    for i, address in enumerate(requests["address"].to_pylist()):
        decoded = decode_messages(requests.slice(i, 1), "ask", 2)
        assert decoded.fields.T.tolist() == [
            list(record[1:]) for record in records if record[0] == address
        ]
        odd_indices = np.flatnonzero(decoded.fields[0] % 2)
        message_tables.insert(
            0,
            build_replies(
                "answer", address, decoded, odd_indices, decoded.fields[1, odd_indices]
            ),
        )
    request_indices, (reply_values,) = replies(
        pa.concat_tables(message_tables), "answer", addresses, 1
    )
    assert (
        sorted(request_indices) == np.flatnonzero(keys % 2).tolist()
        and (reply_values == values[request_indices]).all()
    )


@HYPOTHESIS_SETTINGS
@hypothesis.given(
    st.lists(st.text("ab \t\n\r\x08\x0e\x1f\x85é", max_size=12).map(str.encode))
)
def test_words_split_on_ascii_whitespace_and_text_boundaries(texts):
    words = Words(texts)
    for text_index, (text, (start, end)) in enumerate(
        zip(texts, pairwise(words.bounds), strict=True)
    ):
        expected = [word.encode() for word in corpus.split_words(text.decode())]
        assert words.hashes()[words.kinds[start:end]].tolist() == list(
            map(xxhash.xxh3_64_intdigest, expected)
        )
        offsets = [
            words.byte_offset(text_index, word_index)
            for word_index in range(start, end + 1)
        ]
        assert [
            text[a:b].strip() for a, b in pairwise(offsets)
        ] == expected and offsets[-1] == len(text)


def test_rebatching_emits_each_text_once_without_splitting():
    texts = [b"x" * size for size in (0, 500, 30, 30, 30, 0, 0, 99)]
    batches = [
        pa.record_batch({"text": pa.array(chunk, pa.binary())})
        for chunk in (texts[:3], [], texts[3:])
    ]
    assert [batch["text"].to_pylist() for batch in rebatch_by_bytes(batches, 100)] == [
        texts[:2],
        texts[2:5],
        texts[5:],
    ]


@pytest.mark.parametrize("n_repeats", [3, 70_000])
def test_duplicate_texts_null_ids_and_duplicate_rows_do_not_skew_blocks(
    spark, n_repeats
):
    rows = (
        [(n, "the same") for n in range(900)]
        + [(None, str(n)) for n in range(900)]
        + [(7, None)] * n_repeats
    )
    blocks_df, _ = partition_into_blocks(
        corpus.create_texts_df(spark, rows), block_bytes=1000
    )
    assert blocks_df.toPandas().block.value_counts().max() < 80
    assert Counter(
        map(
            tuple,
            explode_copies(blocks_df).selectExpr("doc_id", "string(text)").collect(),
        )
    ) == Counter(rows)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(range(40)),
        *pairwise(rng.sample(range(100, 140), 40)),
        *((299, k) for k in range(200, 299)),
    ]
    edges += [(rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(170)] + [
        (500, 500),
        (1, 0),
    ]
    roots = corpus.smallest_reachable({node for edge in edges for node in edge}, edges)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    staged_before = set(checkpoint_dir.glob("staged-*"))
    components_df = connected_components(
        create_small_dataframe(spark, [*edges, (None, 3)], "a bigint, b bigint")
    )
    assert_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )
    assert len(set(checkpoint_dir.glob("staged-*")) - staged_before) == 1


@pytest.mark.parametrize(
    "n_numbers", [0, 1, SLICE_SIZE - 1, SLICE_SIZE, SLICE_SIZE + 1, 2 * SLICE_SIZE]
)
def test_varint_encoding_round_trips_across_slice_boundaries(n_numbers):
    def encode_varint(number: int) -> bytes:
        first, *rest = [
            number >> shift & 127 for shift in range(0, max(number.bit_length(), 1), 7)
        ]
        return bytes([first | 128, *rest])

    rng = random.Random(n_numbers)
    numbers = [rng.getrandbits(rng.randint(1, 64)) for _ in range(n_numbers)]
    bounds = sorted(
        min(bound, n_numbers)
        for bound in (
            0,
            0,
            5,
            SLICE_SIZE - 1,
            SLICE_SIZE,
            SLICE_SIZE,
            n_numbers,
            n_numbers,
        )
    )
    packed = pack_varints(np.array(numbers, np.uint64), np.array(bounds))
    assert packed.to_pylist() == [
        b"".join(map(encode_varint, numbers[start:end]))
        for start, end in pairwise(bounds)
    ]
    unpacked, unpacked_bounds = unpack_varints(pa.chunked_array([packed]))
    assert (
        unpacked.view(np.uint64).tolist() == numbers
        and unpacked_bounds.tolist() == bounds
    )
