"""Rescoring from leaf sets must be bit-identical to traversing every tree again."""

from __future__ import annotations

import random

import pytest

from payroute.runtime import create_small_dataframe
from payroute.sources.tables import MODEL_NODES
from payroute.trees.model import CompiledModel, SuccessModel
from tests.made_up import create_table_df

FIXED_FEATURES = {"amount": "euros", "hour": "hour"}
FEATURES = ["amount", "hour", "tried_goldcard", "n_previous_attempts"]
# Leaves per fold tree: a root-only tree, a stump, and sizes around the capacity limits of one and two leaf sets.
LEAF_COUNTS = {"Small": [1, 2, 20], "Large": [63, 64, 126, 127, 300]}


def random_tree(n_leaves: int, rng: random.Random) -> dict[int, tuple]:
    """Map node numbers to (feature, threshold, probability). A few thresholds are null."""
    tree = {1: (None, None, rng.random())}
    for _ in range(n_leaves - 1):
        leaf_no = rng.choice(
            [
                node_no
                for node_no, node in tree.items()
                if node[0] is None and node_no < 2**10
            ]
        )
        tree[leaf_no] = (
            rng.choice(FEATURES),
            float(rng.randrange(5)) if rng.random() > 0.03 else None,
            0.5,
        )
        tree |= {
            child: (None, None, rng.random())
            for child in (2 * leaf_no, 2 * leaf_no + 1)
        }
    return tree


TREES = {
    psp: [random_tree(size, random.Random(size)) for size in sizes]
    for psp, sizes in LEAF_COUNTS.items()
}


def predict_tree(tree: dict[int, tuple], feature_values: tuple) -> float:
    node_no = 1
    while (feature := tree[node_no][0]) is not None:
        value = feature_values[FEATURES.index(feature)]
        threshold = tree[node_no][1]
        node_no = 2 * node_no + (
            value is None or threshold is None or value > threshold
        )
    return tree[node_no][2]


def predict_ensemble(psp: str, feature_values: tuple) -> float:
    total = 0.0
    for tree in TREES[psp]:
        total += predict_tree(tree, feature_values)
    return total / len(TREES[psp])


@pytest.fixture(scope="module")
def model(spark) -> CompiledModel:
    nodes = [
        (psp, fold, node_no, feature, threshold, 9, 3, prob, prob)
        for psp, trees in TREES.items()
        for fold, tree in enumerate(trees)
        for node_no, (feature, threshold, prob) in tree.items()
    ]
    return SuccessModel.from_nodes(create_table_df(spark, nodes, MODEL_NODES))


@pytest.mark.parametrize("n_attempts", [0, 2, "n_attempts"])
def test_rescoring_matches_reference_tree_traversal(spark, model, n_attempts):
    rng, providers = random.Random(5), list(TREES)
    feature_rows = [
        tuple(rng.choice([None, 0.0, 1.0, 2.0, 3.0, 4.0, 5.0]) for _ in FEATURES)
        for _ in range(1500)
    ]
    schema = "id int, euros double, hour double, tried double, n_attempts double"
    leaf_sets_df = model.settled(
        create_small_dataframe(
            spark, [(i, *row) for i, row in enumerate(feature_rows)], schema
        ),
        providers,
        FIXED_FEATURES,
    )
    probs = model.rescored(
        providers,
        FIXED_FEATURES,
        {"tried_goldcard": "tried", "n_previous_attempts": n_attempts},
        "id > 0",
    )

    model_inputs = (
        feature_rows
        if isinstance(n_attempts, str)
        else [(*row[:3], n_attempts) for row in feature_rows]
    )
    expected = {
        i: [predict_ensemble(psp, row) for psp in providers] if i else None
        for i, row in enumerate(model_inputs)
    }
    assert dict(leaf_sets_df.select("id", probs).collect()) == expected
    assert not set(FIXED_FEATURES.values()) & set(leaf_sets_df.columns)
