"""Jobs that monitor the production model and promote retrained models that outperform it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from payroute.operators.features import (
    get_valid_requests,
    with_features,
    with_static_features,
)
from payroute.operators.outages import detect_degraded_periods
from payroute.operators.oversight import (
    estimate_doubly_robust_gain,
    compute_feature_drift,
)
from payroute.plans.inputs import (
    read_model,
    read_nodes,
    read_sessions,
    read_sessions_and_router,
    read_valid_attempts,
)
from payroute.plans.training import (
    grid_configs,
    compute_test_metrics,
    prepare_training,
    save_tuned_model,
    tune,
)
from payroute.runtime import staging_scope
from payroute.settings import DEFAULTS, Settings
from payroute.sources.model_store import publish_model
from payroute.sources.outputs import OutputFolder
from payroute.sources.tables import REQUESTS
from payroute.trees.model import SuccessModel
from payroute.trees.scoring import score_known_providers


def feature_drift_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure per-feature drift between logged attempts and new checkout requests."""
    baseline = with_static_features(read_valid_attempts(spark, data_dir), settings)
    return compute_feature_drift(
        baseline, get_valid_requests(REQUESTS.read(spark, data_dir), settings), settings
    )


def audit_routing_gain(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check the predicted first-attempt gain against observed outcomes, since replay relies mostly on the model."""
    sessions, router = read_sessions_and_router(spark, data_dir, settings)
    return estimate_doubly_robust_gain(with_features(sessions, settings), router)


def detect_provider_outages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Detect periods when a provider had under half its expected successes, and report affected and lost purchases.

    Writes all degraded periods to ``spells`` and the statistically significant ones to ``incidents``.
    """
    out = OutputFolder.for_job(spark, "detect_provider_outages", out_dir)
    model = read_model(spark, data_dir, settings)
    with staging_scope():
        scored = score_known_providers(
            with_features(read_sessions(spark, data_dir, settings), settings), model
        )
        degraded_periods = out.table("spells", detect_degraded_periods(scored))
    out.problems(
        "incidents",
        degraded_periods.where("is_outage"),
        "provider outages: {n}",
        logging.ERROR,
    )
    return degraded_periods


def promote_provider_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Retrain each provider's model and promote it if it improves the Brier score on held-out purchases.

    Writes the new models to ``candidate``, the metrics to ``comparison``, and the selected models as the next
    version of ``published``. That directory can be used as ``model_dir`` for any job, including this one.
    """
    out = OutputFolder.for_job(spark, "promote_provider_models", out_dir)
    old_nodes = read_nodes(spark, data_dir, settings)
    old_model = SuccessModel.from_nodes(old_nodes, settings)
    candidate_out = out.subfolder("candidate")
    attempts, providers = prepare_training(
        candidate_out, data_dir, grid_configs, settings
    )
    new_nodes = save_tuned_model(
        candidate_out, tune(candidate_out, attempts, providers, settings), settings
    )
    new_model = SuccessModel.from_nodes(new_nodes, settings)

    def evaluate_model(version: str, model: SuccessModel) -> DataFrame:
        test_metrics = compute_test_metrics(attempts, providers, model)
        renamed = test_metrics.selectExpr(
            "psp", "n", "n_test", f"auc AS {version}_auc", f"brier AS {version}_brier"
        )
        return renamed.withColumn(f"has_{version}", col("psp").isin(model.providers))

    metrics = evaluate_model("old", old_model).join(
        evaluate_model("new", new_model), ["psp", "n", "n_test"]
    )
    selection_expr = "IF(has_new AND (NOT has_old OR new_brier < old_brier), 'new', IF(has_old, 'old', 'none'))"
    metric_columns = ["old_auc", "new_auc", "old_brier", "new_brier"]
    comparison = out.table(
        "comparison",
        metrics.selectExpr(
            "psp", "n", "n_test", *metric_columns, f"{selection_expr} AS chosen"
        ),
    )

    promoted = comparison.where("chosen = 'new'")
    selected_nodes = new_nodes.join(promoted, "psp", "left_semi").unionByName(
        old_nodes.join(promoted, "psp", "left_anti")
    )
    publish_model(out.subfolder("published"), selected_nodes)
    return comparison
