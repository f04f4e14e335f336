"""Streaming jobs that update purchase sessions incrementally as payment attempts arrive.

A late-arriving attempt can extend a session, change its key or merge two sessions, however old they are,
and a single session can account for a third of all traffic. Spark's keyed state would need a watermark for
the late data and would run the skewed session in one task. These jobs instead store a few rows per session
in time-ordered tables, and read back only the sessions that are close in time to the micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payroute.operators import session_totals
from payroute.operators.economics import FeeSchedule
from payroute.operators.features import build_retry_features
from payroute.operators.routing import Router, recommend
from payroute.operators.sessions import sessionize
from payroute.operators.upkeep import (
    SESSION_RANGE_COLUMNS,
    SESSION_TYPES,
    get_affected_bucket_ranges,
    compact_sessions,
    compute_covering_ranges,
    sessions_near,
    with_bucket_range,
)
from payroute.runtime import cached, run_concurrently, repartition_by
from payroute.settings import DEFAULTS, Settings
from payroute.sources.tables import ATTEMPTS, Table
from payroute.streaming.job import StreamJob

HISTORY = Table(
    "history",
    {
        **ATTEMPTS.types,
        **SESSION_TYPES,
        "stands_for": "bigint",
        "until": "timestamp_ntz",
    },
)
ADVICE = Table(
    "advice",
    {
        "purchase_group": "string",
        "attempt_number": "bigint",
        "tx_id": "bigint",
        "next_psp": "string",
        "prob": "double",
        "bv": "double",
    },
)


class SessionOutcomesJob(StreamJob):
    """Maintain the ``sessions`` table: the running cost and profit of every purchase, including open ones.

    The ``failures`` table is append-only. It is read when a late-arriving success means failures must be retracted.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        schedule: FeeSchedule,
        settings: Settings = DEFAULTS,
    ):
        super().__init__(spark, out_dir)
        self.schedule = schedule
        self.settings = settings
        self.sessions = self.table(
            session_totals.SESSION_TOTALS,
            "purchase_group",
            reach=SESSION_RANGE_COLUMNS,
            replaced_by="purchase_group",
        )
        self.failures = self.table(session_totals.FAILURES, reach=("cell", "cell"))

    def process(self, batch_df: DataFrame, version: int) -> None:
        new_attempts = session_totals.price_new_attempts(
            batch_df, self.schedule, self.settings
        )
        candidate_sessions = self.sessions.read(
            version - 1, get_affected_bucket_ranges(batch_df, self.settings)
        )
        n_tasks = self.settings.tasks_for(batch_df.count())
        with cached(
            session_totals.link_affected_runs(
                candidate_sessions, new_attempts, self.settings, n_tasks
            )
        ) as runs:
            invalidated_buckets = session_totals.get_invalidated_buckets(
                runs, self.settings
            )
            stored_failures = self.failures.read(
                version - 1, compute_covering_ranges(invalidated_buckets, "cell")
            )
            new_failures = session_totals.get_failures_before_success(
                new_attempts, runs
            )
            retracted_failures = session_totals.get_retracted_failures(
                stored_failures, invalidated_buckets
            )
            totals = session_totals.compute_session_totals(
                runs, new_failures, retracted_failures, self.settings
            )
            superseded = session_totals.get_superseded_sessions(runs, self.settings)
            run_concurrently(
                self.out.spark,
                lambda: self.failures.commit(version, new_failures, bulk=n_tasks > 1),
                lambda: self.sessions.commit(
                    version, totals, removed=superseded, bulk=n_tasks > 1
                ),
            )

    def result(self) -> DataFrame:
        return self.sessions.read().select(*session_totals.OUTCOME_TYPES)


class RetryAdviceJob(StreamJob):
    """Maintain the ``advice`` table: the recommended next provider for each failed attempt that can be retried.

    The ``history`` table stores each session's attempts up to the limit; the last row also represents all later ones.
    """

    def __init__(self, spark: SparkSession, out_dir: str, router: Router):
        super().__init__(spark, out_dir)
        self.router = router
        key_cols = "purchase_group", "attempt_number"
        self.history = self.table(
            HISTORY,
            *key_cols,
            reach=SESSION_RANGE_COLUMNS,
            replaced_by="purchase_group",
        )
        self.advice = self.table(ADVICE, *key_cols, replaced_by="purchase_group")

    def process(self, batch_df: DataFrame, version: int) -> None:
        settings = self.router.settings
        candidate_history = self.history.read(
            version - 1, get_affected_bucket_ranges(batch_df, settings)
        )
        new_attempts = batch_df.selectExpr(
            *ATTEMPTS.columns, "1L AS stands_for", "tmsp AS until"
        )
        with (
            cached(sessions_near(candidate_history, batch_df, settings)) as superseded,
            cached(
                superseded.selectExpr(*new_attempts.columns).union(new_attempts)
            ) as affected_attempts,
        ):
            sessions = sessionize(affected_attempts, settings)
            n_tasks = settings.tasks_for(sessions.estimated_rows)
            compacted = with_bucket_range(
                compact_sessions(sessions, settings.max_attempts), settings
            )
            self.history.commit(
                version, compacted, removed=superseded, bulk=n_tasks > 1
            )

        failures = self.history.written_in(version).where(
            f"success = 0 AND attempt_number < {settings.max_attempts}"
        )
        retry_features = build_retry_features(
            repartition_by(failures, "purchase_group", n_tasks), settings
        )
        advice = recommend(retry_features, self.router).withColumnRenamed(
            "rec_psp", "next_psp"
        )
        self.advice.commit(version, advice, removed=self.history.removed_in(version))

    def result(self) -> DataFrame:
        return self.advice.read()
