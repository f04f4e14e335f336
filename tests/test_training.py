"""Test tuning, calibration and the full study against brute-force references that use the same split and folds."""

from __future__ import annotations

import logging
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from payroute import DEFAULTS, TreeLimits
from payroute.operators.tuning import DIAGNOSTIC_COLUMNS
from payroute.plans import study
from payroute.plans.definitions import definition
from payroute.plans.description import REPORT_KEYS
from payroute.plans.evaluation import logged_outcomes, policy_outcomes
from payroute.plans.oversight import promote_provider_models
from payroute.plans.sampling import split_sessions, split_summary
from payroute.plans.stored_model import predict_calibrated
from payroute.plans.study import run_routing_study
from payroute.plans.training import (
    holdout_metrics,
    split_features,
    train_calibrated_models,
    tune_provider_models,
)
from payroute.plans.tree_fitting import out_of_fold_scores
from payroute.sources.folders import claim_output_folder
from payroute.sources.outputs import OutputFolder
from payroute.sources.tables import ATTEMPTS
from payroute.trees.cross_fitting import with_folds
from tests import brute_force, made_up
from tests.support import (
    assert_same_rows,
    rows_of,
    run_sql,
    sample_dir,
    features_and_labels,
)

SMALL_GRID = replace(
    DEFAULTS,
    max_depths=(1, 3),
    min_leaf_sizes=(5, 25),
    min_split_sizes=(10, 120),
    default_limits=TreeLimits(2, 10, 30),
    provider_limits=(),
)


@pytest.fixture(scope="module")
def attempts(spark, dirty_dir, tmp_path_factory) -> pd.DataFrame:
    """Return attempts for known providers with their features, split and, for training rows, fold."""
    output_folder = OutputFolder(spark, str(tmp_path_factory.mktemp("split")))
    split_df = split_features(output_folder, ATTEMPTS.read(spark, dirty_dir), DEFAULTS)
    folds_df = with_folds(split_df.where("split = 'train'"), DEFAULTS.providers)
    pdf = split_df.toPandas().merge(
        folds_df.select("purchase_group", "attempt_number", "fold").toPandas(),
        how="left",
    )
    return pdf[pdf.psp.isin(DEFAULTS.providers)]


def iter_fold_trees(train_pdf: pd.DataFrame, limits: TreeLimits):
    for fold, validation_pdf in train_pdf.groupby("fold"):
        yield brute_force.tree(
            *features_and_labels(train_pdf[train_pdf.fold != fold]), limits
        ), *features_and_labels(validation_pdf)


def expected_trials(train_pdf: pd.DataFrame) -> list[tuple]:
    trials = []
    for config_id, limits in enumerate(SMALL_GRID.grid):
        aucs = [
            brute_force.auc(brute_force.predict_scores(tree, x), y)
            for tree, x, y in iter_fold_trees(train_pdf, limits)
        ]
        full_tree = brute_force.tree(*features_and_labels(train_pdf), limits)
        train_auc = brute_force.auc(
            brute_force.predict_scores(full_tree, features_and_labels(train_pdf)[0]),
            features_and_labels(train_pdf)[1],
        )
        auc_mean = round(float(np.mean(aucs)), 9)
        auc_se = float(np.std(aucs) / 5**0.5)
        tree_size = (len(full_tree) + 1) // 2, max(
            node[0] for node in full_tree.values()
        )
        trials.append(
            (
                config_id,
                *limits,
                auc_mean,
                auc_se,
                train_auc,
                train_auc - auc_mean,
                *tree_size,
            )
        )
    best_trial = max(trials, key=lambda trial: trial[4])
    candidates = [
        trial for trial in trials if trial[4] >= best_trial[4] - best_trial[5]
    ]
    selected_trial = min(
        candidates, key=lambda trial: (*trial[8:], trial[1], -trial[2], -trial[3])
    )
    return [(*trial, trial is selected_trial) for trial in trials]


def expected_probabilities(
    pdf: pd.DataFrame, limits: TreeLimits, calibrator=brute_force.isotonic
) -> np.ndarray:
    calibrated_probs = [
        calibrator(
            brute_force.predict_scores(tree, x),
            y,
            at=brute_force.predict_scores(tree, features_and_labels(pdf)[0]),
        )
        for tree, x, y in iter_fold_trees(pdf[pdf.split == "train"], limits)
    ]
    return np.mean(calibrated_probs, axis=0)


def read_sheets(csv_dir: Path) -> pd.DataFrame:
    return pd.concat(
        pd.read_csv(file, sep=";", decimal=",")
        for file in sorted(csv_dir.glob("*.csv"))
    )


def test_training_split_matches_split_sessions(spark, dirty_dir, attempts):
    split_by_session = dict(
        split_sessions(spark, dirty_dir).select("purchase_group", "split").collect()
    )
    assert (attempts.purchase_group.map(split_by_session) == attempts.split).all()


def test_grid_search_matches_independently_fitted_trees(
    spark, dirty_dir, attempts, tmp_path
):
    train_pdf = attempts[attempts.split == "train"]
    expected = [
        (psp, *trial)
        for psp, pdf in train_pdf.groupby("psp")
        for trial in expected_trials(pdf)
    ]
    assert_same_rows(
        tune_provider_models(spark, dirty_dir, str(tmp_path), SMALL_GRID),
        expected,
        tolerance=2e-9,
    )

    provider_pdf = read_sheets(tmp_path / "tuning_by_provider_csv" / "psp=UK_Card")
    assert (
        "psp" not in provider_pdf
        and len(provider_pdf) == 8
        and provider_pdf.cv_auc_mean.is_monotonic_decreasing
    )
    assert read_sheets(
        tmp_path / "tuning_csv"
    ).psp.value_counts().to_dict() == dict.fromkeys(DEFAULTS.providers, 8)
    chosen_params_df = spark.read.parquet(f"{tmp_path}/chosen_parameters")
    diagnostics_df = chosen_params_df.select(
        "psp", "trial_id", *TreeLimits._fields, *DIAGNOSTIC_COLUMNS
    )
    assert_same_rows(
        diagnostics_df, [trial[:9] for trial in expected if trial[-1]], tolerance=2e-9
    )


def test_model_averages_five_trees_calibrated_on_held_out_folds(
    spark, dirty_dir, attempts, tmp_path
):
    expected, metrics = [], []
    for psp, pdf in attempts.groupby("psp"):
        (limits,) = (
            TreeLimits(*trial[1:4])
            for trial in expected_trials(pdf[pdf.split == "train"])
            if trial[-1]
        )
        scored_pdf = pdf.assign(prob=expected_probabilities(pdf, limits))
        expected_pdf = scored_pdf[
            [
                "purchase_group",
                "attempt_number",
                "tx_id",
                "psp",
                "success",
                "split",
                "prob",
            ]
        ]
        expected += expected_pdf.itertuples(index=False)
        prob, success = (
            scored_pdf[scored_pdf.split == "test"][["prob", "success"]]
            .round(9)
            .to_numpy()
            .T
        )
        brier = float(np.mean((prob - success) ** 2))
        metrics.append(
            (psp, len(pdf) - len(prob), brute_force.auc(prob, success), brier)
        )

    assert_same_rows(
        train_calibrated_models(spark, dirty_dir, str(tmp_path), SMALL_GRID), expected
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/test_metrics").select(
            "psp", "n_train", "auc", "brier"
        ),
        metrics,
    )
    assert spark.read.parquet(f"{tmp_path}/rules").where("rule = ''").count() == 4
    assert (
        spark.read.parquet(f"{tmp_path}/model/parameters")
        .dropna(subset=DIAGNOSTIC_COLUMNS)
        .count()
        == 4
    )


def test_training_reuses_tuning_results_only_for_same_inputs(
    spark, dirty_dir, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    stump_settings = replace(SMALL_GRID, max_depths=(1,))
    tune_provider_models(spark, dirty_dir, str(tmp_path), stump_settings)
    monkeypatch.setattr("payroute.plans.training.cross_fit", interrupt)
    assert train_calibrated_models(
        spark, dirty_dir, str(tmp_path), replace(stump_settings, calibration="sigmoid")
    ).count()
    with pytest.raises(InterruptedError):
        train_calibrated_models(spark, sample_dir(), str(tmp_path), stump_settings)


def test_both_calibration_methods_are_evaluated_on_test_set(spark, dirty_dir, attempts):
    metrics_pdf = (
        holdout_metrics(spark, dirty_dir, settings=SMALL_GRID)
        .toPandas()
        .set_index(["psp", "method"])
    )
    for psp, pdf in attempts.groupby("psp"):
        is_test = (pdf.split == "test").to_numpy()
        row_counts = [len(pdf), (~is_test).sum(), is_test.sum()]
        success = features_and_labels(pdf)[1][is_test]
        for calibrator in (brute_force.isotonic, brute_force.sigmoid):
            prob = expected_probabilities(pdf, SMALL_GRID.default_limits, calibrator)[
                is_test
            ].round(9)
            expected_metrics = [
                brute_force.auc(prob, success),
                np.mean((prob - success) ** 2),
            ]
            assert list(metrics_pdf.loc[psp, calibrator.__name__]) == pytest.approx(
                row_counts + expected_metrics
            )


def test_sample_log_models_beat_baseline_on_test_set(spark):
    scored_pdf = (
        train_calibrated_models(spark, sample_dir("sf0.01"))
        .where("split = 'test'")
        .toPandas()
    )
    large_groups = [pdf for _, pdf in scored_pdf.groupby("psp") if len(pdf) >= 1000]
    assert len(large_groups) >= 3
    for pdf in large_groups:
        assert brute_force.auc(pdf.prob.to_numpy(), pdf.success.to_numpy()) > 0.6
        assert ((pdf.prob - pdf.success) ** 2).mean() < pdf.success.var(ddof=0)


def test_provider_with_too_few_attempts_is_logged_and_never_selected(
    spark, tmp_path, caplog
):
    log = [
        row
        for row in made_up.random_log(300)
        if row.psp != "Simplecard" or row.tx_id % 20 == 0
    ]
    data_dir = made_up.write_tables(tmp_path / "data", payment_attempts=log)
    with caplog.at_level(logging.WARNING, "payroute"):
        run_routing_study(spark, data_dir, f"{tmp_path}/out", SMALL_GRID)
    assert (
        "no model for Simplecard;" in caplog.text
        and "too few attempts to tune Simplecard;" in caplog.text
    )
    trials_df = spark.read.parquet(f"{tmp_path}/out/tuning/trials").where(
        "psp = 'Simplecard'"
    )
    assert_same_rows(
        trials_df.select("cv_auc_mean", "train_auc", "n_leaves", "depth"),
        [(None, None, 0, 0)] * 8,
    )
    outcomes_df = spark.read.parquet(f"{tmp_path}/out/evaluation/outcomes")
    assert (
        outcomes_df.where(
            "'Simplecard' IN (first_psp, second_psp) OR n_attempts = 0"
        ).count()
        == 0
    )


def test_study_on_empty_log_returns_zero_totals(spark, empty_dir):
    result = {
        metric: values
        for metric, *values in rows_of(run_routing_study(spark, empty_dir))
    }
    assert (
        result["n_sessions"] == result["total_profit"] == [0, 0, 0]
        and result["avg_profit"] == [None] * 3
    )


def test_interrupted_study_resumes_and_evaluates_exactly_the_test_set(
    spark, dirty_dir, tmp_path, monkeypatch
):
    def interrupt_write(output_folder: OutputFolder, *_):
        # Simulate the partial output of an interrupted write, using synthetic data.
        claim_output_folder(spark, output_folder.path("outcomes"))
        made_up.write_parquet(
            Path(output_folder.path("outcomes/unfinished.parquet")),
            ATTEMPTS,
            made_up.random_log(3),
        )
        raise InterruptedError

    def get_file_mtimes() -> dict[Path, int]:
        return {file: file.stat().st_mtime_ns for file in tmp_path.rglob("part-*")}

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(study, "write_outcomes", interrupt_write)
        run_routing_study(spark, dirty_dir, str(tmp_path), SMALL_GRID)
    mtimes_before_restart = get_file_mtimes()

    result = rows_of(run_routing_study(spark, dirty_dir, str(tmp_path), SMALL_GRID))
    final_mtimes = get_file_mtimes()
    assert mtimes_before_restart.items() < final_mtimes.items()
    assert (
        rows_of(run_routing_study(spark, dirty_dir, str(tmp_path), SMALL_GRID))
        == result
        and get_file_mtimes() == final_mtimes
    )

    test_df = split_sessions(spark, dirty_dir).where("split = 'test'")
    logged_df = (
        logged_outcomes(spark, dirty_dir)
        .where("profit IS NOT NULL")
        .join(test_df, "purchase_group", "semi")
    )
    policy_df = policy_outcomes(
        spark, dirty_dir, replace(DEFAULTS, model_dir=f"{tmp_path}/model")
    )
    outcomes_df = spark.read.parquet(f"{tmp_path}/evaluation/outcomes").select(
        *policy_df.columns
    )
    assert_same_rows(outcomes_df, policy_df.join(test_df, "purchase_group", "semi"))
    matched_df = outcomes_df.join(logged_df, "purchase_group", "semi")
    total_profits = [
        df.groupBy().sum("profit").first()[0] for df in (logged_df, matched_df)
    ]
    assert (
        "total_profit",
        *total_profits,
        total_profits[1] - total_profits[0],
    ) in result
    sensitivity_df = spark.read.parquet(
        f"{tmp_path}/evaluation/cost_sensitivity"
    ).where("c_percent = 4")
    assert sensitivity_df.first().total_profit == total_profits[1]

    with pytest.raises(ValueError, match="other inputs or settings"):
        run_routing_study(spark, dirty_dir, str(tmp_path), replace(SMALL_GRID, seed=1))

    for name in REPORT_KEYS:
        expected = (
            split_summary(spark, dirty_dir)
            if name == "split_summary"
            else run_sql(definition(name), dirty_dir)
        )
        assert_same_rows(spark.read.parquet(f"{tmp_path}/description/{name}"), expected)


def test_study_resumes_with_reordered_log_but_rejects_modified_log(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    def run_study(rows: list) -> None:
        run_routing_study(
            spark,
            made_up.write_tables(tmp_path / "data", payment_attempts=rows),
            f"{tmp_path}/out",
        )

    monkeypatch.setattr(study, "split_features", interrupt)
    duplicate = made_up.attempt(1, "10:00:00", country=None, card="X")
    replacement = made_up.attempt(2, "10:00:00")
    log = [duplicate, duplicate, *made_up.random_log(30)]
    for equivalent_log in (log, log[::-1]):
        with pytest.raises(InterruptedError):
            run_study(equivalent_log)
    for modified_log in (
        [row._replace(success=0) for row in log],
        [replacement, replacement, *log[2:]],
    ):
        with pytest.raises(ValueError, match="other inputs or settings"):
            run_study(modified_log)


@pytest.mark.parametrize(
    "job",
    [run_routing_study, train_calibrated_models, holdout_metrics, out_of_fold_scores],
)
def test_limits_exceeding_max_model_size_fail_fast(spark, dirty_dir, tmp_path, job):
    deep_tree_settings = replace(
        DEFAULTS, max_depths=(3, 17), default_limits=TreeLimits(18, 1, 2)
    )
    with pytest.raises(ValueError, match="a model may have 4,000,000"):
        job(spark, dirty_dir, str(tmp_path), deep_tree_settings)
    assert not list(tmp_path.iterdir())


def test_promotion_publishes_better_model_per_provider(
    spark, dirty_dir, attempts, tmp_path
):
    is_test = attempts.split == "test"
    # Synthetic production model: overfit to one provider's test set, constant for another, and missing the other two.
    leaked_pdf = attempts[is_test & (attempts.psp == "UK_Card")]
    overfit_tree = brute_force.tree(
        *features_and_labels(leaked_pdf), TreeLimits(12, 1, 2), balanced=False
    )
    old_nodes = [
        ("UK_Card", 0, node_no, *node[1:], node[-1])
        for node_no, node in overfit_tree.items()
    ]
    data_dir = made_up.write_tables(
        tmp_path / "data",
        payment_attempts=made_up.dirty_tables()["payment_attempts"],
        provider_fees=[*made_up.FEE_ROWS, ("Unused", 9, 1.0, 1.0)],
        model_nodes=old_nodes + made_up.constant_model({"Goldcard": 1.0}),
    )
    result_df = promote_provider_models(spark, data_dir, f"{tmp_path}/out", SMALL_GRID)

    expected = [("Unused", 0, 0, None, None, None, None, "none")]
    expected_predictions = []
    for psp, pdf in attempts.groupby("psp"):
        (limits,) = (
            TreeLimits(*trial[1:4])
            for trial in expected_trials(pdf[pdf.split == "train"])
            if trial[-1]
        )
        old_prob = {
            "UK_Card": brute_force.predict_scores(
                overfit_tree, features_and_labels(pdf)[0]
            ),
            "Goldcard": np.ones(len(pdf)),
        }.get(psp)
        new_prob, test_mask = (
            expected_probabilities(pdf, limits),
            (pdf.split == "test").to_numpy(),
        )
        test_probs, success = [
            prob if prob is None else prob[test_mask].round(9)
            for prob in (old_prob, new_prob)
        ], features_and_labels(pdf)[1][test_mask]
        aucs = [
            prob if prob is None else brute_force.auc(prob, success)
            for prob in test_probs
        ]
        brier_scores = [
            prob if prob is None else float(np.mean((prob - success) ** 2))
            for prob in test_probs
        ]
        expected.append(
            (
                psp,
                len(pdf),
                len(success),
                *aucs,
                *brier_scores,
                "old" if psp == "UK_Card" else "new",
            )
        )
        expected_predictions += zip(
            pdf.purchase_group,
            pdf.attempt_number,
            (old_prob if psp == "UK_Card" else new_prob).tolist(),
        )
    assert_same_rows(result_df, expected)

    # Simulate the partial output of an interrupted publish of the next version.
    made_up.write_parquet(
        tmp_path / "out/published/version-2/model_nodes.parquet/unfinished.parquet",
        ATTEMPTS,
        [],
    )
    scored_df = predict_calibrated(
        spark, dirty_dir, replace(DEFAULTS, model_dir=f"{tmp_path}/out/published")
    )
    assert_same_rows(
        scored_df.select("purchase_group", "attempt_number", "prob")
        .toArrow()
        .drop_null(),
        expected_predictions,
    )
