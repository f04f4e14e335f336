"""Apply corrections and late-arriving attempts to the stored log and to the feature table built from it.

Both jobs can be safely rerun against the same ``out_dir``, with the same or new updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payroute.operators.features import get_feature_columns, with_features
from payroute.operators.sessions import sessionize
from payroute.operators.upkeep import (
    CURRENT_ATTEMPTS,
    SESSION_RANGE_COLUMNS,
    SESSION_TYPES,
    init_current_attempts,
    get_affected_bucket_ranges,
    compute_covering_ranges,
    sessions_near,
    resolve_upserts,
    with_bucket_range,
)
from payroute.runtime import cached, run_concurrently, staging_scope
from payroute.settings import DEFAULTS, Settings
from payroute.sieve import prefilter_by_keys
from payroute.sources.keyed_table import KeyedTable
from payroute.sources.outputs import OutputFolder
from payroute.sources.tables import ATTEMPTS, UPDATES, Table


def merge_attempt_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the updates into the ``attempts`` table, which is initialized from the log, and return its rows."""
    out = OutputFolder.for_job(spark, "merge_attempt_updates", out_dir)
    attempts = get_or_create_attempts_table(out, ATTEMPTS.read(spark, data_dir))
    apply_updates(attempts, UPDATES.read(spark, data_dir))
    return attempts.read().drop("received_at")


def refresh_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply the updates and recompute the ``features`` table for the affected sessions only."""
    out = OutputFolder.for_job(spark, "refresh_feature_table", out_dir)
    attempts = get_or_create_attempts_table(out, ATTEMPTS.read(spark, data_dir))
    schema = _build_feature_schema(settings)
    features = KeyedTable(
        spark,
        out.path("features"),
        schema,
        ("tx_id",),
        SESSION_RANGE_COLUMNS,
        replaced_by="purchase_group",
    )

    def init_features_if_missing() -> None:
        if features.latest_version() < 0:
            _commit_features(
                features, base_version, attempts.read(base_version), settings
            )

    base_version = attempts.latest_version()
    run_concurrently(
        spark,
        init_features_if_missing,
        lambda: apply_updates(attempts, UPDATES.read(spark, data_dir)),
    )
    # Feature versions mirror attempt versions, so a run interrupted between the two commits catches up here.
    for version in range(features.latest_version() + 1, attempts.latest_version() + 1):
        _refresh_features(features, attempts, version, settings)
    return features.read().selectExpr(*get_feature_columns(settings))


def get_or_create_attempts_table(out: OutputFolder, log: DataFrame) -> KeyedTable:
    """Return the current attempts table in ``out``, creating it from ``log`` if it does not exist."""
    attempts = KeyedTable(
        out.spark,
        out.path(CURRENT_ATTEMPTS.name),
        CURRENT_ATTEMPTS,
        ("tx_id",),
        ("tx_id", "tx_id"),
    )
    attempts.commit(0, init_current_attempts(log))
    return attempts


def apply_updates(attempts: KeyedTable, updates: DataFrame) -> None:
    current = attempts.read(within=compute_covering_ranges(updates, "tx_id"))
    with cached(resolve_upserts(current, updates).drop("replaced")) as upserts:
        if upserts.count():
            attempts.commit(attempts.latest_version() + 1, upserts)


def _build_feature_schema(settings: Settings) -> Table:
    """Build the feature table schema, including the log and session columns needed to re-sessionize its rows."""
    feature_types = dict.fromkeys(settings.static_features, "int") | dict.fromkeys(
        settings.history_features, "bigint"
    )
    return Table("features", SESSION_TYPES | feature_types | ATTEMPTS.types)


def _commit_features(
    features: KeyedTable,
    version: int,
    log: DataFrame,
    settings: Settings,
    removed: DataFrame | None = None,
) -> None:
    sessions = sessionize(log, settings)
    feature_rows = with_bucket_range(with_features(sessions, settings), settings)
    features.commit(
        version,
        feature_rows,
        removed,
        bulk=settings.tasks_for(sessions.estimated_rows) > 1,
    )


def _refresh_features(
    features: KeyedTable, attempts: KeyedTable, version: int, settings: Settings
) -> None:
    """Re-sessionize the attempts written in ``version``, along with the sessions near their old and new versions."""
    new_versions = ATTEMPTS.conform(attempts.written_in(version))
    changed_ids = new_versions.select("tx_id")
    previous_snapshot = attempts.read(
        version - 1, compute_covering_ranges(changed_ids, "tx_id")
    )
    old_versions = ATTEMPTS.conform(
        prefilter_by_keys(previous_snapshot, changed_ids, ["tx_id"]).may_match.join(
            changed_ids, "tx_id"
        )
    )
    with staging_scope(), cached(old_versions.union(new_versions)) as changes:
        candidates = features.read(
            within=get_affected_bucket_ranges(changes, settings)
        ).select(*SESSION_TYPES, *ATTEMPTS.columns)
        with cached(sessions_near(candidates, changes, settings)) as superseded:
            unchanged = ATTEMPTS.conform(
                superseded.join(changed_ids, "tx_id", "left_anti")
            )
            with cached(unchanged.union(new_versions)) as affected:
                _commit_features(
                    features, version, affected, settings, removed=superseded
                )
