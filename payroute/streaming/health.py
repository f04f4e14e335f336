"""Streaming jobs that maintain success metrics per provider."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from payroute.functions.clock import hour_start
from payroute.operators.economics import FeeSchedule
from payroute.operators.quality import valid_attempts
from payroute.operators.rates import RATE_EXPR, count_outcomes
from payroute.operators.upkeep import (
    CURRENT_ATTEMPTS,
    init_current_attempts,
    update_daily_counts,
    count_daily_outcomes,
    compute_covering_ranges,
    resolve_upserts,
)
from payroute.runtime import cached, run_concurrently
from payroute.sources.tables import Table
from payroute.streaming.job import StreamJob

_METRIC_TYPES = {"n": "bigint", "n_success": "bigint", "rate": "double"}
HOURLY = Table(
    "hourly",
    {
        "psp": "string",
        "hour_start": "timestamp_ntz",
        **_METRIC_TYPES,
        "total_fee": "double",
    },
)
DAILY = Table("daily", {"psp": "string", "attempt_date": "date", **_METRIC_TYPES})


class ProviderHealthJob(StreamJob):
    """Maintain volume, success rate and fees per provider and hour in the ``hourly`` table.

    This is a streaming aggregation whose state is one row per provider and hour, regardless of traffic volume.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, out_dir: str, schedule: FeeSchedule):
        super().__init__(spark, out_dir)
        self.schedule = schedule
        self.hourly = self.table(HOURLY, "psp", "hour_start")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        counts_df = count_outcomes(
            valid_attempts(stream_df),
            "psp",
            expr(f"{hour_start('tmsp')} AS hour_start"),
        )
        return counts_df.selectExpr(
            "*",
            RATE_EXPR,
            f"{self.schedule.total('n_success', '(n - n_success)')} AS total_fee",
        )

    def process(self, batch_df: DataFrame, version: int) -> None:
        self.hourly.commit(version, batch_df)

    def result(self) -> DataFrame:
        return self.hourly.read()


class AttemptUpsertJob(StreamJob):
    """Upsert a feed of updates into the ``attempts`` table and incrementally update the ``daily`` table.

    Both tables are initialized from ``log`` when ``out_dir`` is new.
    """

    def __init__(self, spark: SparkSession, out_dir: str, log: DataFrame):
        super().__init__(spark, out_dir)
        self.attempts = self.table(CURRENT_ATTEMPTS, "tx_id", reach=("tx_id", "tx_id"))
        self.daily = self.table(DAILY, "psp", "attempt_date")
        self.attempts.commit(0, init_current_attempts(log))
        self.daily.commit(
            0, count_daily_outcomes(self.attempts.read(0)).selectExpr("*", RATE_EXPR)
        )

    def process(self, batch_df: DataFrame, version: int) -> None:
        current_df = self.attempts.read(
            version - 1, compute_covering_ranges(batch_df, "tx_id")
        )
        with cached(resolve_upserts(current_df, batch_df), fill=True) as upserts_df:
            daily_counts_df = update_daily_counts(
                self.daily.read(version - 1), upserts_df
            )
            daily_upserts_df = daily_counts_df.where("n > 0").selectExpr("*", RATE_EXPR)
            daily_deletes_df = daily_counts_df.where("n = 0")
            run_concurrently(
                self.out.spark,
                lambda: self.attempts.commit(version, upserts_df),
                lambda: self.daily.commit(
                    version, daily_upserts_df, removed=daily_deletes_df
                ),
            )

    def result(self) -> DataFrame:
        return self.daily.read()
