"""Peeling against a trie that lists every prefix. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from payroute.llm import prefix_trie as peeling
from payroute.llm.prefix_trie import build_prefix_trie
from payroute.llm.tables import CONVERSATIONS
from payroute.runtime import create_small_dataframe
from tests.llm import corpus
from tests.support import assert_same_rows, rows_of


def digest(*conv_ids: int) -> str:
    return hashlib.sha256(",".join(map(str, sorted(conv_ids))).encode()).hexdigest()


def expected_trie_nodes(
    rows: list[tuple], turnless: tuple[int, ...] = ()
) -> list[tuple]:
    conversations = defaultdict(tuple, dict.fromkeys(turnless, ()))
    ids_by_prefix = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is not None, row[1] or 0)
    ):
        conversations[conv_id] += ((role or "", text or ""),)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    parents = [path[:-1] for path in ids_by_prefix if path]
    nodes = []
    for path, conv_ids in ids_by_prefix.items():
        subtree = [prefix for prefix in ids_by_prefix if prefix[: len(path)] == path]
        saved_chars = sum(
            (len(ids_by_prefix[prefix]) - 1) * len(prefix[-1][1])
            for prefix in subtree
            if prefix
        )
        terminal_digest = digest(
            *(conv_id for conv_id in conv_ids if conversations[conv_id] == path)
        )
        position = (
            min(conv_ids),
            len(path),
            min(ids_by_prefix[path[:-1]]) if path else None,
        )
        nodes.append(
            (
                *position,
                len(conv_ids),
                parents.count(path),
                len(set(subtree) - set(parents)),
                saved_chars,
                terminal_digest,
            )
        )
    return nodes


def create_conversations_df(spark, rows: list[tuple]):
    return create_small_dataframe(spark, rows, CONVERSATIONS.ddl)


@pytest.fixture
def floors(monkeypatch) -> list[int]:
    """Record the minimum trie depth processed by each shuffle."""
    min_depths = []
    original_fn = peeling._lowest_uncrowded

    def record_min_depth(*args) -> int:
        min_depths.append(original_fn(*args))
        return min_depths[-1]

    monkeypatch.setattr(peeling, "_lowest_uncrowded", record_min_depth)
    return min_depths


def test_small_trie_matches_hand_computed_nodes(spark):
    texts_by_conv = {
        10: ["hi 🙂", "yes"],
        9: ["hi 🙂", "yes"],
        4: ["hi 🙂", "no"],
        7: ["hi 🙂"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in texts_by_conv.items()
        for turn, text in enumerate(texts)
    ]
    expected = [(2, 0, None, 5, 1, 2, 15, digest(2)), (4, 1, 2, 4, 2, 2, 15, digest(7))]
    expected += [
        (4, 2, 4, 1, 0, 1, 0, digest(4)),
        (9, 2, 4, 2, 0, 1, 3, hashlib.sha256(b"9,10").hexdigest()),
    ]
    assert_same_rows(
        build_prefix_trie(
            create_conversations_df(spark, rows),
            create_small_dataframe(spark, [(2,), (7,)], "conv_id int"),
        ),
        expected,
    )


@pytest.mark.parametrize("most_turns", [1, 10**6])
def test_edge_case_rows_give_same_trie_for_any_task_turn_limit(
    spark, floors, monkeypatch, most_turns
):
    monkeypatch.setattr(peeling, "IDS_PER_PIECE", 3)
    rows = corpus.conversations(150)
    turns = corpus.with_conflicting_columns(
        create_conversations_df(spark, [*rows, (None, 0, "user", "a")]),
        "path",
        "depth",
        "name",
        "step",
    )
    conv_ids = create_small_dataframe(
        spark, [(-777,), (777,), (777,), (None,), (rows[0][0],)], "conv_id bigint"
    )
    trie = build_prefix_trie(turns.repartition(3), conv_ids, (most_turns, most_turns))
    assert_same_rows(trie, expected_trie_nodes(rows, turnless=(-777, 777)))
    assert floors == [1, 0] if most_turns > 1 else floors[-6:] == [5, 4, 3, 2, 1, 0]


def test_long_skewed_prefix_and_very_long_conversation_need_few_shuffles(spark, floors):
    rows = [
        (conv_id, turn, "user", "same") for conv_id in range(60) for turn in range(40)
    ]
    rows += [(conv_id, 40, "user", str(conv_id)) for conv_id in range(60)]
    rows += [(99, turn, "user", "on") for turn in range(20_000)]
    trie = build_prefix_trie(
        create_conversations_df(spark, rows), task_turns=(100, 100)
    )
    assert trie.count() == 1 + 40 + 60 + 20_000 and 41 in floors and len(floors) <= 7
    expected = [
        (0, 0, None, 61, 2, 61, 40 * 59 * 4, digest()),
        (0, 40, 0, 60, 60, 60, 59 * 4, digest()),
    ]
    assert_same_rows(trie.where("n_children > 1"), expected)


def test_turn_tie_breaking_is_independent_of_row_order(spark):
    turns = [
        (None, "user", "a"),
        (None, "user", "b"),
        (1, "x", "c"),
        (1, "y", "c"),
        (1, "y", "c"),
    ]
    rows = [(1, *turn) for turn in turns] + [(2, *turn) for turn in reversed(turns)]
    assert rows_of(
        build_prefix_trie(create_conversations_df(spark, rows)).select(
            "depth", "n_convs"
        )
    ) == [(depth, 2) for depth in range(6)]


def test_no_turns(spark):
    assert build_prefix_trie(create_conversations_df(spark, [])).collect() == []
    root_only_trie = build_prefix_trie(
        create_conversations_df(spark, []), spark.range(2).toDF("conv_id")
    )
    assert_same_rows(root_only_trie, [(0, 0, None, 2, 0, 1, 0, digest(0, 1))])
