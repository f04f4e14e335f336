"""Check feature contributions against exact Shapley values computed over all feature subsets."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np

from payroute import DEFAULTS
from payroute.plans.inputs import read_features, read_model
from payroute.plans.stored_model import explain_model_predictions, predict_calibrated
from payroute.trees import explanation
from tests import made_up
from tests.made_up import attempt
from tests.support import assert_same_rows, sample_dir

SPLIT_THRESHOLDS = {
    "amount": [49.9, 120.0, 250.0],
    "hour": [5.5, 15.0, None],
    "secured_3d": [0.5],
    "tried_uk_card": [0.5, 1.5],
}
SPLIT_THRESHOLDS["is_visa"] = [0.5]
CONTRIBUTION_COLUMNS = [f"c_{name}" for name in DEFAULTS.features]


def random_tree(rng: random.Random) -> dict[int, tuple]:
    """Map node numbers to (feature, threshold, row count, probability). Paths may repeat features and nodes may be empty."""
    nodes, queue = {}, [1]
    for node_no in queue:
        feature = (
            rng.choice(list(SPLIT_THRESHOLDS))
            if node_no < 128 and rng.random() < 0.8
            else None
        )
        queue += [2 * node_no, 2 * node_no + 1] if feature else []
        nodes[node_no] = (
            feature,
            feature and rng.choice(SPLIT_THRESHOLDS[feature]),
            rng.choice([0, 3, 10, 70]),
            rng.random(),
        )
    return nodes


def value(
    tree: dict[int, tuple], known_features: dict[str, np.ndarray], node_no: int = 1
):
    feature, threshold, _, prob = tree[node_no]
    if feature is None:
        return prob
    left, right = (value(tree, known_features, 2 * node_no + side) for side in (0, 1))
    if feature in known_features:
        return (
            right
            if threshold is None
            else np.where(known_features[feature] <= threshold, left, right)
        )
    n_left, n_right = (tree[2 * node_no + side][2] for side in (0, 1))
    return (
        (n_left * left + n_right * right) / (n_left + n_right)
        if n_left + n_right
        else (left + right) / 2
    )


def test_two_feature_contributions_match_hand_computed_values(spark, tmp_path):
    nodes = [
        (1, "secured_3d", 0.5, 100, 0.0),
        (2, None, None, 50, 0.1),
        (3, "amount", 50.0, 50, 0.0),
    ]
    nodes += [(6, None, None, 25, 0.9), (7, None, None, 25, 0.5)]
    model = [("UK_Card", 0, *node, 0, 0.5, prob) for *node, prob in nodes]
    log = [
        attempt(1, "10:00:00", secured_3d=1, amount=20),
        attempt(2, "10:00:00", "Goldcard"),
    ]
    data_dir = made_up.write_tables(tmp_path, payment_attempts=log, model_nodes=model)
    explanations_df = explain_model_predictions(spark, data_dir)
    # Expected prediction by feature subset: none 0.4, 3-D Secure only 0.7, amount only 0.5, both 0.9.
    expected = (1, 0.9, 0.4, (0.3 + 0.4) / 2, (0.1 + 0.2) / 2, 0.0)
    assert_same_rows(
        explanations_df.select(
            "tx_id", "prob", "base", "c_secured_3d", "c_amount", "c_hour"
        ),
        [expected],
    )


def test_contributions_match_exact_shapley_values(spark, tmp_path):
    rng = random.Random(4)
    folds = {"UK_Card": [-1, 0, 1, 2, 3, 4], "Goldcard": [0, 3], "Rarecard": [1, 2]}
    trees = {
        (psp, fold): random_tree(rng)
        for psp, psp_folds in folds.items()
        for fold in psp_folds
    }
    model = [
        (*key, node_no, *node[:3], 0, 0.5, node[3])
        for key, tree in trees.items()
        for node_no, node in tree.items()
    ]
    log = [
        *made_up.random_log(150),
        attempt(1, "10:00:00", "Rarecard"),
        attempt(2, "23:00:00", "Rarecard", amount=7),
    ]
    data_dir = made_up.write_tables(tmp_path, payment_attempts=log, model_nodes=model)

    expected = []
    for psp, psp_pdf in (
        read_features(spark, data_dir, DEFAULTS)
        .toPandas()
        .query("psp in @folds")
        .groupby("psp")
    ):
        subset_values = {}
        for subset in (
            frozenset(names)
            for size in range(len(SPLIT_THRESHOLDS) + 1)
            for names in combinations(SPLIT_THRESHOLDS, size)
        ):
            known_features = {name: psp_pdf[name].to_numpy(float) for name in subset}
            fold_values = [
                np.broadcast_to(value(trees[psp, fold], known_features), len(psp_pdf))
                for fold in folds[psp]
                if fold >= 0
            ]
            subset_values[subset] = np.mean(fold_values, axis=0)
        shapley = dict.fromkeys(DEFAULTS.features, np.zeros(len(psp_pdf)))
        for name in SPLIT_THRESHOLDS:
            weighted_marginals = [
                (subset_values[s | {name}] - subset_values[s])
                / math.comb(len(SPLIT_THRESHOLDS) - 1, len(s))
                for s in subset_values
                if name not in s
            ]
            shapley[name] = sum(weighted_marginals) / len(SPLIT_THRESHOLDS)
        expected += zip(
            *(
                column.tolist()
                for column in (
                    psp_pdf.tx_id,
                    subset_values[frozenset()],
                    *shapley.values(),
                )
            )
        )
    assert_same_rows(
        explain_model_predictions(spark, data_dir).select(
            "tx_id", "base", *CONTRIBUTION_COLUMNS
        ),
        expected,
    )


def test_stored_model_explanations_sum_to_predictions_and_rank_features(
    spark, tmp_path
):
    explanations_df = explain_model_predictions(spark, sample_dir(), str(tmp_path))
    predictions_df = (
        predict_calibrated(spark, sample_dir())
        .where("prob IS NOT NULL")
        .drop("success")
    )
    assert explanations_df.columns == [
        *predictions_df.columns,
        "base",
        *CONTRIBUTION_COLUMNS,
    ]
    assert_same_rows(
        explanations_df.select(*predictions_df.columns), predictions_df, tolerance=0
    )

    explanations_pdf = explanations_df.toPandas()
    expected_ranking = []
    assert (
        explanations_pdf[["base", *CONTRIBUTION_COLUMNS]].sum(axis=1)
        - explanations_pdf.prob
    ).abs().max() < 1e-8
    for psp, psp_pdf in explanations_pdf.groupby("psp"):
        means = (
            psp_pdf[CONTRIBUTION_COLUMNS]
            .abs()
            .mean()
            .sort_values(ascending=False, kind="stable")
        )
        expected_ranking += [
            (psp, name[2:], mean, rank)
            for rank, (name, mean) in enumerate(means.items(), 1)
        ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/feature_ranking"), expected_ranking
    )


def test_explanations_handle_empty_input_and_constant_model(spark, empty_dir, tmp_path):
    assert explain_model_predictions(spark, empty_dir).count() == 0
    tables = {
        "payment_attempts": [attempt(1, "10:00:00")],
        "model_nodes": made_up.constant_model({"UK_Card": 0.25}),
    }
    explanations_df = explain_model_predictions(
        spark, made_up.write_tables(tmp_path, **tables)
    )
    assert_same_rows(
        explanations_df.select("base", *CONTRIBUTION_COLUMNS), [(0.25, *[0.0] * 22)]
    )


def test_shapley_computation_deduplicates_equivalent_rows_per_subtree(
    spark, dirty_dir, monkeypatch
):
    forest = read_model(spark, dirty_dir, DEFAULTS).forest
    original_paths = explanation._paths
    leaf_row_counts = []

    def paths_spy(*args):
        for node_index, cover_fractions, path_mismatches in original_paths(*args):
            if forest.right[node_index] == node_index:
                leaf_row_counts.append(len(path_mismatches))
            yield node_index, cover_fractions, path_mismatches

    monkeypatch.setattr(explanation, "_paths", paths_spy)
    features = (
        np.random.default_rng(0).integers(0, 3, (20_000, len(DEFAULTS.features))) ** 8.0
    )
    base, contributions = explanation.compute_shapley_values(
        forest, features, "UK_Card"
    )
    assert np.median(leaf_row_counts) < len(features) / 10
    assert np.allclose(
        base + contributions.sum(axis=0),
        forest.probability(features, "UK_Card"),
        rtol=0,
        atol=1e-9,
    )
    assert (
        explanation.compute_shapley_values(forest, features[:3], "UK_Card")[1]
        == contributions[:, :3]
    ).all()
