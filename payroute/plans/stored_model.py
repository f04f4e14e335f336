"""Jobs that apply, inspect, evaluate and recalibrate the production model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from payroute.operators import metrics
from payroute.operators.estimates import binned_auc
from payroute.operators.features import ATTEMPT_KEY
from payroute.operators.sampling import reindex_by_provider
from payroute.plans.inputs import read_features_and_model, read_nodes
from payroute.runtime import staged
from payroute.settings import DEFAULTS, Settings
from payroute.sources.model_store import save_model
from payroute.sources.outputs import OutputFolder
from payroute.trees.calibration import calibrate
from payroute.trees.explanation import explain_predictions, rank_features
from payroute.trees.inspection import (
    extract_decision_rules,
    compute_tree_aucs,
    compute_tree_stats,
)
from payroute.trees.scoring import (
    score_known_providers,
    with_leaf,
    with_leaf_counts,
    with_probability,
)


def publish_stored_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save the model to the ``model`` directory, reload it, and return the size of each loaded tree."""
    out = OutputFolder.for_job(spark, "publish_stored_model", out_dir)
    return compute_tree_stats(
        save_model(out.subfolder("model"), read_nodes(spark, data_dir, settings))
    )


def tree_rules(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract readable decision rules from the top levels of each provider's tree."""
    return extract_decision_rules(read_nodes(spark, data_dir, settings))


def predict_tree_leaves(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each attempt's leaf node and raw score from its provider's uncalibrated tree."""
    predictions = with_leaf(*read_features_and_model(spark, data_dir, settings))
    return predictions.selectExpr(*ATTEMPT_KEY, "psp", "node_no", "score", "predicted")


def predict_calibrated(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each attempt's calibrated success probability for the provider it used."""
    scored = with_probability(*read_features_and_model(spark, data_dir, settings))
    return scored.selectExpr(*ATTEMPT_KEY, "psp", "success", "prob")


def explain_model_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Decompose each attempt's predicted probability into a base value and exact per-feature Shapley values.

    Writes these to ``contributions`` and per-provider feature importance to ``feature_ranking``.
    """
    out = OutputFolder.for_job(spark, "explain_model_predictions", out_dir)
    features, model = read_features_and_model(spark, data_dir, settings)
    contributions = out.table(
        "contributions", explain_predictions(features, model, ATTEMPT_KEY)
    )
    out.table("feature_ranking", rank_features(contributions, settings.features))
    return contributions


def tree_auc(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each tree's AUC on its provider's logged attempts."""
    aucs = compute_tree_aucs(
        _read_nodes_with_log_counts(spark, data_dir, settings), ["psp", "fold"]
    )
    return aucs.selectExpr(
        "psp", "fold", "held_rows AS n", "held_success AS n_success", "held_auc AS auc"
    )


def stored_model_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the AUC and Brier score of each provider's calibrated model on the log."""
    features, model = read_features_and_model(spark, data_dir, settings)
    provider_metrics = metrics.compute_model_metrics(
        score_known_providers(features, model), ["psp"]
    )
    return reindex_by_provider(provider_metrics, model.providers, ["n", "n_success"])


def approx_model_auc(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the model's AUC per provider and over all providers, to within 0.001."""
    return binned_auc(
        score_known_providers(*read_features_and_model(spark, data_dir, settings))
    )


def daily_model_monitoring(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily model metrics per provider to detect drift and outages."""
    return metrics.compute_daily_metrics(
        score_known_providers(*read_features_and_model(spark, data_dir, settings))
    )


def calibration_reliability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare predicted and observed success rates, since routing by expected value depends on calibration."""
    return metrics.reliability(
        score_known_providers(*read_features_and_model(spark, data_dir, settings))
    )


def calibrate_isotonic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recalibrate leaf probabilities on the log with isotonic regression and save the result to ``model``."""
    return _recalibrate(spark, data_dir, out_dir, settings, "isotonic")


def calibrate_sigmoid(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recalibrate leaf probabilities on the log with a sigmoid fit and save the result to ``model``."""
    return _recalibrate(spark, data_dir, out_dir, settings, "sigmoid")


def _read_nodes_with_log_counts(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return with_leaf_counts(
        read_nodes(spark, data_dir, settings),
        *read_features_and_model(spark, data_dir, settings),
    )


def _recalibrate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    settings: Settings,
    method: str,
) -> DataFrame:
    out = OutputFolder.for_job(spark, f"calibrate_{method}", out_dir)
    nodes = staged(
        calibrate(
            _read_nodes_with_log_counts(spark, data_dir, settings), method, "new_prob"
        )
    )
    is_fold_tree = f"fold >= 0 AND fold < {settings.n_folds}"
    # Fall back to the existing probabilities for providers with no attempts.
    prob = expr(f"IF({is_fold_tree} AND new_prob IS NOT NULL, new_prob, prob)")
    save_model(out.subfolder("model"), nodes.withColumn("prob", prob))
    return nodes.where(f"{is_fold_tree} AND feature IS NULL").selectExpr(
        "psp",
        "fold",
        "node_no",
        "held_rows AS n",
        "held_success AS n_success",
        "score",
        "new_prob",
    )
