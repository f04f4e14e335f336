"""Test that the distributed trainer produces exactly the same trees as an exhaustive search."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from payroute import DEFAULTS, TreeLimits
from payroute.plans.features import build_feature_table
from payroute.plans.inputs import read_features
from payroute.plans.sampling import assign_folds
from payroute.plans.tree_fitting import (
    backtest_latest_month,
    best_split_per_feature,
    fit_binned_trees,
    fit_provider_trees,
    fixed_configs,
    out_of_fold_scores,
)
from payroute.trees import blocks, growth, splits
from payroute.trees.growth import grow_trees
from payroute.trees.training_set import training_set
from tests import brute_force, made_up
from tests.support import assert_same_rows, sample_dir, features_and_labels

SMALL_TREE_SETTINGS = replace(
    DEFAULTS,
    default_limits=TreeLimits(3, 10, 30),
    provider_limits=(("Goldcard", TreeLimits(2, 1, 2)),),
)

NODE_COLUMNS = [
    "node_no",
    "depth",
    "feature",
    "threshold",
    "n_rows",
    "n_success",
    "score",
]


@pytest.fixture(scope="module")
def dirty_features(spark, dirty_dir) -> pd.DataFrame:
    features_pdf = build_feature_table(spark, dirty_dir).toPandas()
    return features_pdf[features_pdf.psp.isin(DEFAULTS.providers)]


@pytest.fixture(scope="module")
def sample_features(spark) -> pd.DataFrame:
    features_pdf = build_feature_table(spark, sample_dir()).toPandas()
    return features_pdf[features_pdf.psp.isin(DEFAULTS.providers)]


def expected_nodes(features_pdf: pd.DataFrame, settings) -> list[tuple]:
    return [
        (psp, node_no, *node)
        for psp, pdf in features_pdf.groupby("psp")
        for node_no, node in brute_force.tree(
            *features_and_labels(pdf),
            settings.limits_for(psp),
            settings.balance_classes,
        ).items()
    ]


def make_single_provider_df(success, **columns) -> pd.DataFrame:
    return pd.DataFrame(
        {
            **dict.fromkeys(DEFAULTS.features, 0.0),
            **columns,
            "psp": "P",
            "success": success,
        }
    )


def fit_trees(spark, pdf: pd.DataFrame, configs: list[TreeLimits], settings=DEFAULTS):
    with training_set(spark.createDataFrame(pdf), ["P"], settings) as dataset:
        return grow_trees(dataset, {"P": configs}).select("config_id", *NODE_COLUMNS)


def assert_trees_match_brute_force(spark, pdf: pd.DataFrame, configs: list[TreeLimits]):
    expected = [
        (config_id, node_no, *node)
        for config_id, limits in enumerate(configs)
        for node_no, node in brute_force.tree(*features_and_labels(pdf), limits).items()
    ]
    nodes_df = fit_trees(spark, pdf, configs)
    assert_same_rows(nodes_df, expected)
    return nodes_df


def test_provider_trees_match_brute_force_on_sample_log(spark, sample_features):
    assert_same_rows(
        fit_provider_trees(spark, sample_dir()),
        expected_nodes(sample_features, DEFAULTS),
    )


@pytest.mark.parametrize("balanced", [True, False])
def test_provider_trees_match_brute_force_on_dirty_log(
    spark, dirty_dir, dirty_features, balanced
):
    settings = replace(SMALL_TREE_SETTINGS, balance_classes=balanced)
    assert_same_rows(
        fit_provider_trees(spark, dirty_dir, settings),
        expected_nodes(dirty_features, settings),
    )


def test_training_rows_are_recomputed_after_cache_eviction(
    spark, dirty_dir, dirty_features
):
    with training_set(
        read_features(spark, dirty_dir, DEFAULTS), DEFAULTS.providers
    ) as dataset:
        spark.catalog.clearCache()
        nodes_df = grow_trees(
            dataset, fixed_configs(DEFAULTS.providers, SMALL_TREE_SETTINGS)
        )
    assert_same_rows(
        nodes_df.select("psp", *NODE_COLUMNS),
        expected_nodes(dirty_features, SMALL_TREE_SETTINGS),
    )


def test_sibling_leaves_predicting_same_class_are_not_pruned(spark):
    pdf = make_single_provider_df(
        [1] * 10 + [0] * 90 + [1] * 40 + [0] * 60, secured_3d=[0] * 100 + [1] * 100
    )
    nodes_df = fit_trees(
        spark, pdf, [TreeLimits(3, 1, 2)], replace(DEFAULTS, balance_classes=False)
    )
    assert_same_rows(
        nodes_df.drop("config_id"),
        [
            (1, 0, "secured_3d", 0.5, 200, 50, 0.25),
            (2, 1, None, None, 100, 10, 0.1),
            (3, 1, None, None, 100, 40, 0.4),
        ],
    )


def test_split_ties_are_broken_by_first_feature_and_lowest_threshold(spark):
    values = np.repeat(np.arange(400) * 1.37, 2)
    pdf = make_single_provider_df([0, 1] * 400, hour=values, tried_goldcard=values)
    assert_trees_match_brute_force(
        spark, pdf, [TreeLimits(2, 1, 2), TreeLimits(2, 45, 2)]
    )


@pytest.mark.parametrize("subdivide", [False, True])
def test_many_configs_match_brute_force_on_noisy_wide_range_features(
    spark, monkeypatch, subdivide
):
    if subdivide:
        monkeypatch.setattr(splits, "SUBDIVIDE_ABOVE_ROWS", 0)
        monkeypatch.setattr(splits, "SUBDIVIDE_ABOVE_SHARE", 0)
        monkeypatch.setattr(blocks, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(5)
    n_rows = 1200
    pdf = make_single_provider_df(
        (rng.random(n_rows) < 0.3).astype(int),
        amount=np.round(rng.standard_cauchy(n_rows) * 100, 2),
        hour=rng.integers(0, 24, n_rows),
        n_previous_attempts=rng.permutation(n_rows) + 10**11,
        tried_uk_card=np.where(
            rng.random(n_rows) < 0.7, 0, rng.integers(1, 5000, n_rows)
        ),
    )
    configs = [
        TreeLimits(depth, min_leaf, min_split)
        for depth in (0, 2, 3)
        for min_leaf in (1, 20, 290)
        for min_split in (2, 500)
    ]
    assert_trees_match_brute_force(spark, pdf, configs)


def test_block_counts_are_aggregated_before_shuffle_by_span(spark, monkeypatch):
    def get_shuffle_stats(plan) -> list[tuple[int, int]]:
        """Return (partition key count, rows shuffled) for each exchange in an executed plan, top down."""
        node_type = plan.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return get_shuffle_stats(
                plan.plan()
                if node_type.endswith("QueryStageExec")
                else plan.executedPlan()
            )
        if node_type == "MapInArrowExec":
            return []
        child_stats = get_shuffle_stats(plan.children().head())
        if node_type != "ShuffleExchangeExec":
            return child_stats
        return [
            (
                plan.outputPartitioning().expressions().size(),
                plan.metrics().apply("recordsRead").value(),
            ),
            *child_stats,
        ]

    monkeypatch.setattr(blocks, "BLOCK_ROWS", 64)
    pdf = make_single_provider_df([0, 1] * 1600, amount=np.arange(3200) % 10)
    full_amount_span = blocks.Spans(
        *(np.array([value]) for value in (0, 0, 0, 0, 1.0, -1.0, 99.0))
    )
    with training_set(spark.createDataFrame(pdf), ["P"]) as dataset:
        key_types = {**blocks.SPAN_TYPES, "position": "double"}
        counts_df = dataset.count(
            blocks.count_values,
            key_types,
            "span",
            nodes=[dataset.root("P", -1)],
            spans=full_amount_span,
        )
        assert sum(row.failures + row.successes for row in counts_df.collect()) == 3200
    assert get_shuffle_stats(counts_df._jdf.queryExecution().executedPlan())[0] == (
        1,
        10,
    )


def test_wide_levels_grow_in_batches_and_finished_nodes_spill_to_tables(
    spark, monkeypatch
):
    def spy_best_splits(
        dataset, split_requests, original_best_splits=growth.best_splits
    ):
        batch_sizes.append(len({request.node for request in split_requests}))
        return original_best_splits(dataset, split_requests)

    batch_sizes, rng = [], np.random.default_rng(8)
    monkeypatch.setattr(growth, "best_splits", spy_best_splits)
    monkeypatch.setattr(growth, "OPEN_NODES_AT_ONCE", 3)
    monkeypatch.setattr(growth, "NODES_PER_TABLE", 16)
    pdf = make_single_provider_df(
        rng.integers(0, 2, 300),
        amount=rng.permutation(300),
        hour=rng.integers(0, 24, 300),
    )
    configs = [TreeLimits(30, 18, 2), TreeLimits(4, 12, 2)]
    assert (
        assert_trees_match_brute_force(spark, pdf, configs).inputFiles()
        and max(batch_sizes) == 3
    )


def test_providers_require_fifty_rows_and_both_classes(spark, tmp_path):
    counts_by_provider = {
        "Moneycard": (49, 20),
        "Goldcard": (50, 1),
        "UK_Card": (80, 0),
    }
    log = [
        made_up.attempt(
            1000 * provider_index + i, "10:00:00", psp, int(i < n_success), amount=i
        )
        for provider_index, (psp, (n_rows, n_success)) in enumerate(
            counts_by_provider.items()
        )
        for i in range(n_rows)
    ]
    nodes_df = fit_provider_trees(
        spark, made_up.write_tables(tmp_path, payment_attempts=log)
    )
    assert_same_rows(nodes_df, [("Goldcard", 1, 0, None, None, 50, 1, 0.5)])


def test_best_split_per_feature_matches_brute_force(spark, dirty_dir, dirty_features):
    expected = []
    for psp, pdf in dirty_features.groupby("psp"):
        x, y = features_and_labels(pdf)
        candidates = brute_force.candidate_splits(
            x, y, len(y) / (2 * np.bincount(y)[y]), min_leaf=20
        )
        for feature_index, name in enumerate(DEFAULTS.features):
            best_split = brute_force.select_best_split(
                [split for split in candidates if split[1] == feature_index]
            )
            n_left = best_split and int((x[:, feature_index] <= best_split[2]).sum())
            expected.append(
                (
                    psp,
                    name,
                    *(
                        (best_split[2], best_split[0], n_left, len(y) - n_left)
                        if best_split
                        else [None] * 4
                    ),
                )
            )
    assert_same_rows(best_split_per_feature(spark, dirty_dir), expected)


def test_binned_trees_have_exact_counts_and_near_reference_impurity(
    spark, sample_features
):
    def compute_impurity(nodes: dict[int, tuple]) -> float:
        *_, total_rows, total_success, _ = nodes[1]
        leaves = [node[3:] for node in nodes.values() if node[1] is None]
        return sum(
            score
            * (1 - score)
            * (
                n_success / total_success
                + (n_rows - n_success) / (total_rows - total_success)
            )
            for n_rows, n_success, score in leaves
        )

    fitted_nodes = fit_binned_trees(spark, sample_dir()).collect()
    for psp, pdf in sample_features.groupby("psp"):
        (x, y), limits = features_and_labels(pdf), DEFAULTS.limits_for(psp)
        nodes = {row.node_no: tuple(row)[2:] for row in fitted_nodes if row.psp == psp}
        leaf_numbers = np.array(brute_force.predict_leaf_numbers(nodes, x))
        for leaf, n_rows in Counter(leaf_numbers).items():
            assert nodes[leaf][3:5] == (n_rows, y[leaf_numbers == leaf].sum())
            assert (
                nodes[leaf][0] <= limits.max_depth and n_rows >= limits.min_samples_leaf
            )
        assert len(nodes) == 2 * len(set(leaf_numbers)) - 1
        assert (
            compute_impurity(nodes)
            <= compute_impurity(brute_force.tree(x, y, limits)) + 0.02
        )


def test_out_of_fold_scores_use_trees_trained_on_other_folds(
    spark, dirty_dir, dirty_features, tmp_path
):
    folds_pdf = assign_folds(spark, dirty_dir).toPandas()[
        ["psp", "purchase_group", "fold"]
    ]
    expected, fold_aucs, cv_summary = [], [], []
    for psp, pdf in dirty_features.merge(folds_pdf).groupby("psp"):
        limits = SMALL_TREE_SETTINGS.limits_for(psp)
        for fold, validation_pdf in pdf.groupby("fold"):
            scores = brute_force.predict_scores(
                brute_force.tree(*features_and_labels(pdf[pdf.fold != fold]), limits),
                features_and_labels(validation_pdf)[0],
            )
            expected_pdf = validation_pdf[
                ["purchase_group", "attempt_number", "tx_id", "psp", "success", "fold"]
            ].assign(score=scores)
            expected += expected_pdf.itertuples(index=False)
            fold_aucs.append(
                (
                    psp,
                    fold,
                    brute_force.auc(scores, features_and_labels(validation_pdf)[1]),
                )
            )
        aucs = np.array([auc for *_, auc in fold_aucs[-5:]])
        train_auc = brute_force.auc(
            brute_force.predict_scores(
                brute_force.tree(*features_and_labels(pdf), limits),
                features_and_labels(pdf)[0],
            ),
            features_and_labels(pdf)[1],
        )
        cv_summary.append(
            (
                psp,
                *map(
                    float,
                    [
                        aucs.mean(),
                        aucs.std() / 5**0.5,
                        train_auc,
                        train_auc - aucs.mean(),
                    ],
                ),
            )
        )

    assert_same_rows(
        out_of_fold_scores(spark, dirty_dir, str(tmp_path), SMALL_TREE_SETTINGS),
        expected,
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/fold_aucs"), fold_aucs)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/cross_validation"), cv_summary, tolerance=2e-9
    )


def test_backtest_splits_purchases_by_first_attempt_month(
    spark, dirty_dir, dirty_features
):
    expected = []
    for psp, pdf in dirty_features.groupby("psp"):
        is_test = pdf.purchase_group.str[-15:-9] == "202404"
        nodes = brute_force.tree(
            *features_and_labels(pdf[~is_test]), SMALL_TREE_SETTINGS.limits_for(psp)
        )
        aucs = [
            brute_force.auc(brute_force.predict_scores(nodes, x), y)
            for x, y in (
                features_and_labels(pdf[~is_test]),
                features_and_labels(pdf[is_test]),
            )
        ]
        expected.append(
            (
                psp,
                int((~is_test).sum()),
                int(is_test.sum()),
                (len(nodes) + 1) // 2,
                *aucs,
            )
        )
    assert_same_rows(
        backtest_latest_month(spark, dirty_dir, SMALL_TREE_SETTINGS), expected
    )


def test_unknown_provider_purchase_can_determine_latest_month(spark, tmp_path):
    log = [
        made_up.attempt(1, "2024-02-05 10:00:00"),
        made_up.attempt(2, "9999-12-31 10:00:00", "Trialcard"),
    ]
    result_df = backtest_latest_month(
        spark, made_up.write_tables(tmp_path, payment_attempts=log)
    )
    assert_same_rows(
        result_df.where("psp = 'UK_Card'"), [("UK_Card", 1, 0, 0, None, None)]
    )


def test_empty_log_produces_no_trees(spark, empty_dir):
    for job in (
        fit_provider_trees,
        fit_binned_trees,
        best_split_per_feature,
        out_of_fold_scores,
    ):
        assert job(spark, empty_dir).count() == 0
    expected = [(psp, 0, 0, 0, None, None) for psp in DEFAULTS.providers]
    assert_same_rows(backtest_latest_month(spark, empty_dir), expected)


def test_fit_loads_one_block_at_a_time_and_preserves_spark_conf(
    spark, dirty_dir, blocks_one_by_one
):
    assert fit_provider_trees(spark, dirty_dir, SMALL_TREE_SETTINGS).where(
        "node_no = 1"
    ).count() == len(DEFAULTS.providers)
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == "10000"


def test_feature_screening_loads_one_block_at_a_time(
    spark, dirty_dir, blocks_one_by_one
):
    assert best_split_per_feature(spark, dirty_dir).count() == len(
        DEFAULTS.providers
    ) * len(DEFAULTS.features)
