from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from payroute.llm.golay import GolayDecoder, bit_patterns, syndromes
from payroute.llm.queries import group_near_duplicates
from payroute.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    simhash_groups,
)
from payroute.runtime import create_small_dataframe
from tests.llm import corpus
from tests.support import assert_same_rows, rows_of


def reference_simhash(text: str | None) -> int:
    words = corpus.split_words(corpus.ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def test_groups_match_all_pairs_comparison(spark, corpus_dir):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text, *_ in corpus.DOCS}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    roots = corpus.smallest_reachable(fingerprints, edges)
    expected = [
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(group_near_duplicates(spark, corpus_dir), expected)


def test_golay_code_is_perfect_and_probes_cover_neighbour_buckets():
    assert sorted(syndromes(np.array(bit_patterns(23, 3)))) == list(range(2048))
    words = np.random.default_rng(1).integers(2**23, size=300)
    probed = defaultdict(set)
    for pos, bucket in zip(*GolayDecoder(1).indices(words), strict=True):
        probed[pos].add(bucket)
    assert {len(buckets) for buckets in probed.values()} == {1, 6}
    for mask in bit_patterns(23, 1):
        assert all(
            bucket in probed[pos]
            for pos, bucket in zip(*GolayDecoder(0).indices(words ^ mask), strict=True)
        )


@pytest.mark.parametrize(
    ("distance", "max_bucket"),
    [(1, 999), (2, 9999), (2, 3), (3, 9999), (3, 60), (4, 9999)],
)
def test_finds_all_similar_pairs_in_sparse_and_oversized_buckets(
    spark, distance, max_bucket
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(40)]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), n % 5))
        for centre in centres
        for n in range(12)
    }
    fingerprints |= {
        centres[0] ^ mask
        for mask in bit_patterns(64, 2)[: 2081 if distance == 2 else 130]
    }
    fingerprints = np.array(sorted(fingerprints), np.uint64)
    expected = np.argwhere(
        np.tril(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance, -1)
    )
    nodes = create_small_dataframe(
        spark,
        enumerate(fingerprints.view(np.int64).tolist()),
        "node bigint, fingerprint bigint",
    )
    actual = find_similar_pairs(nodes, distance, max_bucket).toPandas().to_numpy()
    assert np.array_equal(np.unique(actual, axis=0), expected)


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (3, "a b c"),
        (3, "a b c"),
        (5, "A  B\nC"),
        (None, "a b c"),
        (None, "alone"),
        (9, None),
        (8, " "),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.create_texts_df(spark, rows), "fingerprint", "node", "component_id"
    )
    expected_groups = [(3, 3), (3, 3), (5, 3), (None, 3), (None, None), (9, 8), (8, 8)]
    assert_same_rows(simhash_groups(docs).drop("fingerprint"), expected_groups)
    expected_docs = [(3, "a b c"), (8, " "), (None, "alone")]
    assert rows_of(drop_near_duplicates(docs)) == [
        (*row, *["other"] * 4) for row in expected_docs
    ]


def test_dedup_keeps_distinct_texts_with_same_id_and_ignores_row_order(spark):
    rows = [
        (1, "first text here", "x"),
        (1, "quite another one", "x"),
        (2, "quite another one", "y"),
    ]
    rows += [
        (1, "first text here", "z"),
        (None, "a third", "x"),
        (7, "a third", "y"),
        (None, "fourth", "x"),
    ]
    ddl = "doc_id int, text string, identity string"
    result, reversed_result = (
        rows_of(drop_near_duplicates(create_small_dataframe(spark, data, ddl)))
        for data in (rows, rows[::-1])
    )
    assert result == reversed_result and set(result) < set(rows)
    assert_same_rows([row[:2] for row in result], [rows[i][:2] for i in (0, 1, 5, 6)])
