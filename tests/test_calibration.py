from __future__ import annotations

from dataclasses import replace

import hypothesis
import numpy as np
import pytest
from hypothesis import strategies as st

from payroute import DEFAULTS
from payroute.plans.stored_model import (
    calibrate_isotonic,
    calibrate_sigmoid,
    publish_stored_model,
    stored_model_metrics,
)
from payroute.sources.model_store import load_model
from payroute.trees.calibration import isotonic_curve, sigmoid_curve
from tests import brute_force
from tests.support import assert_same_rows

HYPOTHESIS_SETTINGS = hypothesis.settings(
    deadline=None, database=None, derandomize=True
)


def leaves(most_rows: int):
    """Return a strategy for dicts that map leaf scores, in hundredths, to (failures, successes) counts."""
    counts = st.tuples(st.integers(0, most_rows), st.integers(0, most_rows)).filter(any)
    return st.dictionaries(st.integers(0, 100), counts, min_size=1, max_size=10)


def as_arrays(observed: dict) -> tuple[np.ndarray, ...]:
    return tuple(
        np.array(
            [
                (score / 100, sum(counts), counts[1])
                for score, counts in sorted(observed.items())
            ]
        ).T
    )


def assert_minimises_cross_entropy(prob, score, n, n_pos) -> None:
    """Assert that both gradients are zero. The loss is convex, so this holds only for the optimal logistic curve."""
    targets = n_pos * (n_pos.sum() + 1) / (n_pos.sum() + 2) + (n - n_pos) / (
        (n - n_pos).sum() + 2
    )
    assert (n * prob - targets).sum() / n.sum() == pytest.approx(0, abs=1e-10)
    assert (score * (n * prob - targets)).sum() / n.sum() == pytest.approx(0, abs=1e-10)


def test_isotonic_pools_violators_interpolates_and_clamps():
    fitted = isotonic_curve(
        *as_arrays({20: (1, 1), 40: (1, 0), 80: (0, 1)}), at=np.array([0, 0.3, 0.6, 1])
    )
    assert fitted == pytest.approx([1 / 3, 1 / 3, 2 / 3, 1])


@HYPOTHESIS_SETTINGS
@hypothesis.given(leaves(most_rows=6))
def test_isotonic_matches_max_min_formula(observed):
    rows = [
        (score / 100, label)
        for score, (n_neg, n_pos) in observed.items()
        for label in [0] * n_neg + [1] * n_pos
    ]
    grid = np.linspace(0, 1, 41)
    assert isotonic_curve(*as_arrays(observed), grid) == pytest.approx(
        brute_force.isotonic(*np.array(rows).T, grid)
    )


@HYPOTHESIS_SETTINGS
@hypothesis.given(leaves(most_rows=3) | leaves(most_rows=10**9))
def test_sigmoid_converges_for_small_and_large_row_counts(observed):
    score, n, n_pos = as_arrays(observed)
    assert_minimises_cross_entropy(
        sigmoid_curve(score, n, n_pos, at=score), score, n, n_pos
    )


def test_sigmoid_is_constant_for_single_observed_score():
    assert sigmoid_curve(
        *as_arrays({30: (0, 3)}), at=np.array([0.0, 1.0])
    ) == pytest.approx([0.8, 0.8])


def test_sigmoid_job_fits_one_logistic_curve_per_tree(spark, dirty_dir):
    result = calibrate_sigmoid(spark, dirty_dir)
    assert_same_rows(
        result.drop("new_prob"), calibrate_isotonic(spark, dirty_dir).drop("new_prob")
    )
    for _, tree in result.toPandas().groupby(["psp", "fold"]):
        assert_minimises_cross_entropy(
            tree.new_prob, tree.score, tree.n, tree.n_success
        )
        log_odds = np.log(tree.new_prob / (1 - tree.new_prob))
        assert (
            np.linalg.matrix_rank(
                np.column_stack([log_odds, tree.score, np.ones(len(tree))]), tol=1e-8
            )
            <= 2
        )


def test_saved_recalibrated_model_loads_and_improves_brier_score(
    spark, dirty_dir, tmp_path
):
    result = calibrate_isotonic(spark, dirty_dir, str(tmp_path))
    saved = load_model(spark, f"{tmp_path}/model")
    key_cols = ["psp", "fold", "node_no"]
    assert_same_rows(saved.drop("prob"), load_model(spark, dirty_dir).drop("prob"))
    assert_same_rows(
        saved.where("fold >= 0 AND feature IS NULL").select(*key_cols, "prob"),
        result.select(*key_cols, "new_prob"),
    )

    baseline_brier = {
        row.psp: row.brier for row in stored_model_metrics(spark, dirty_dir).collect()
    }
    new_metrics = stored_model_metrics(
        spark, dirty_dir, replace(DEFAULTS, model_dir=f"{tmp_path}/model")
    ).collect()
    assert all(row.brier < baseline_brier[row.psp] for row in new_metrics)


def test_model_is_unchanged_after_in_place_overwrite(spark, dirty_dir, tmp_path):
    publish_stored_model(spark, dirty_dir, str(tmp_path))
    publish_stored_model(
        spark,
        dirty_dir,
        str(tmp_path),
        replace(DEFAULTS, model_dir=f"{tmp_path}/model"),
    )
    assert_same_rows(
        load_model(spark, f"{tmp_path}/model"),
        load_model(spark, dirty_dir),
        tolerance=0,
    )


def test_empty_input_skips_calibration_and_keeps_existing_probabilities(
    spark, empty_dir, tmp_path
):
    result = calibrate_sigmoid(spark, empty_dir, str(tmp_path))
    assert_same_rows(result.select("n", "new_prob").distinct(), [(0, None)])
    assert_same_rows(
        load_model(spark, f"{tmp_path}/model"), load_model(spark, empty_dir)
    )
