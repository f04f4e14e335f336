"""Broadcast model scores must exactly match the compiled model and agree with a reference tree traversal."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import numpy as np
import pytest

from payroute import DEFAULTS, TreeLimits
from payroute.operators.routing import route_requests
from payroute.plans.catalog import discover_batch_jobs
from payroute.plans.inputs import read_features, read_model, read_router
from payroute.plans.stored_model import predict_calibrated, predict_tree_leaves
from payroute.runtime import run_concurrently
from payroute.sources.tables import REQUESTS
from payroute.streaming.intake import RequestRoutingJob
from payroute.trees.model import BroadcastModel, CompiledModel
from tests import brute_force, made_up
from tests.support import assert_same_rows, features_and_labels

COMPILED_SETTINGS = replace(
    DEFAULTS, max_attempts=3, default_limits=TreeLimits(2, 10, 30), provider_limits=()
)
BROADCAST_SETTINGS = replace(COMPILED_SETTINGS, max_compiled_nodes=0)


@pytest.fixture(scope="module")
def uneven_dir(tmp_path_factory) -> str:
    """Write a dataset whose model is missing a provider and some trees, and has null and NaN thresholds."""
    threshold_overrides = {2: None, 7: float("nan")}
    nodes = [
        (
            psp,
            fold,
            node_no,
            feature,
            threshold_overrides.get(node_no, threshold),
            *rest,
        )
        for psp, fold, node_no, feature, threshold, *rest in made_up.random_model()
        if psp != "Moneycard" and (psp, fold) not in {("Goldcard", -1), ("UK_Card", 3)}
    ]
    return made_up.write_tables(
        tmp_path_factory.mktemp("uneven"), **made_up.dirty_tables(), model_nodes=nodes
    )


@pytest.mark.parametrize(
    "name",
    [
        "predict_calibrated",
        "predict_tree_leaves",
        "tree_auc",
        "out_of_fold_scores",
        "route_checkout_requests",
        "recommend_for_attempts",
        "policy_outcomes",
    ],
)
def test_broadcast_and_compiled_models_give_identical_results(spark, uneven_dir, name):
    def run_job(settings):
        return discover_batch_jobs()[name](
            spark, uneven_dir, settings=settings
        ).toArrow()

    compiled_result, broadcast_result = run_concurrently(
        spark, partial(run_job, COMPILED_SETTINGS), partial(run_job, BROADCAST_SETTINGS)
    )
    assert (
        compiled_result.num_rows
        and compiled_result.schema.types == broadcast_result.schema.types
    )
    assert_same_rows(broadcast_result, compiled_result, tolerance=0)


def test_streaming_job_routes_with_broadcast_model(spark, uneven_dir, tmp_path):
    compiled_router, broadcast_router = (
        read_router(spark, uneven_dir, settings)
        for settings in (COMPILED_SETTINGS, BROADCAST_SETTINGS)
    )
    assert isinstance(compiled_router.model, CompiledModel) and isinstance(
        broadcast_router.model, BroadcastModel
    )
    requests_df = REQUESTS.read(spark, uneven_dir).distinct()
    requests_df.write.parquet(f"{tmp_path}/inbox")
    routed_df = RequestRoutingJob(spark, f"{tmp_path}/out", broadcast_router).catch_up(
        REQUESTS.stream(spark, f"{tmp_path}/inbox")
    )
    assert_same_rows(
        routed_df, route_requests(requests_df, compiled_router), tolerance=0
    )


def test_depth_twelve_model_matches_reference_tree_traversal(spark, tmp_path):
    rng = np.random.default_rng(12)
    n_splits = 2**12 - 1
    feature_max = {
        "amount": 400,
        "hour": 23,
        "day_of_month": 31,
        "secured_3d": 1,
        "is_visa": 1,
        "n_previous_attempts": 4,
    }

    def build_complete_tree() -> dict[int, tuple]:
        names = rng.choice(list(feature_max), n_splits).tolist()
        fractions = rng.random(n_splits).tolist()
        splits = [
            (name, fraction * feature_max[name])
            for name, fraction in zip(names, fractions)
        ] + [(None, None)] * (n_splits + 1)
        values = rng.random(len(splits)).tolist()
        return {
            node_no: (0, *split, 9, 3, value)
            for node_no, (split, value) in enumerate(zip(splits, values), 1)
        }

    trees = {
        (psp, fold): build_complete_tree()
        for psp in DEFAULTS.providers
        for fold in range(-1, 5)
    }
    nodes = [
        (*key, node_no, *node[1:], node[-1])
        for key, tree in trees.items()
        for node_no, node in tree.items()
    ]
    data_dir = made_up.write_tables(
        tmp_path, payment_attempts=made_up.random_log(200), model_nodes=nodes
    )
    assert len(nodes) == 196_584 and isinstance(
        read_model(spark, data_dir, DEFAULTS), BroadcastModel
    )

    expected_probs, expected_leaves = [], []
    for psp, psp_pdf in (
        read_features(spark, data_dir, DEFAULTS).toPandas().groupby("psp")
    ):
        x, tx_ids = features_and_labels(psp_pdf)[0], psp_pdf.tx_id.tolist()
        expected_probs += zip(
            tx_ids,
            np.mean(
                [brute_force.predict_scores(trees[psp, fold], x) for fold in range(5)],
                axis=0,
            ).tolist(),
        )
        expected_leaves += zip(
            tx_ids, brute_force.predict_leaf_numbers(trees[psp, -1], x)
        )
    assert_same_rows(
        predict_calibrated(spark, data_dir).select("tx_id", "prob"), expected_probs
    )
    assert_same_rows(
        predict_tree_leaves(spark, data_dir).select("tx_id", "node_no"), expected_leaves
    )
