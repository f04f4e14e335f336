"""Streaming jobs that process each attempt or checkout exactly once, even if it is duplicated or arrives late.

Records are deduplicated against the output table itself, so no state store has to retain every id indefinitely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payroute.operators.quality import get_invalid_attempts, valid_attempts
from payroute.operators.routing import OFFER_COLUMNS, Router, route_requests
from payroute.operators.upkeep import compute_covering_ranges, get_new_records
from payroute.runtime import run_concurrently
from payroute.sources.keyed_table import KeyedTable
from payroute.sources.tables import ATTEMPTS, Table
from payroute.streaming.job import StreamJob

CLEAN = Table("clean", {**ATTEMPTS.types, "attempt_date": "date"})
QUARANTINE = Table("quarantine", {**ATTEMPTS.types, "bad_columns": "string"})
DECISIONS = Table(
    "decisions",
    {
        "request_id": "bigint",
        "status": "string",
        "rec_psp": "string",
        **dict.fromkeys(OFFER_COLUMNS, "double"),
    },
)


class AttemptIngestJob(StreamJob):
    """Ingest valid attempts into the ``clean`` table and invalid ones into ``quarantine``."""

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.clean = self.table(CLEAN, reach=("tx_id", "tx_id"))
        self.quarantine = self.table(QUARANTINE, reach=("tx_id", "tx_id"))

    def process(self, batch_df: DataFrame, version: int) -> None:
        id_ranges = compute_covering_ranges(batch_df, "tx_id")

        def append_new_records(table: KeyedTable, df: DataFrame) -> None:
            table.commit(
                version,
                get_new_records(df, table.read(version - 1, id_ranges), "tx_id"),
            )

        run_concurrently(
            self.out.spark,
            lambda: append_new_records(
                self.clean,
                valid_attempts(batch_df).selectExpr("*", "date(tmsp) AS attempt_date"),
            ),
            lambda: append_new_records(self.quarantine, get_invalid_attempts(batch_df)),
        )

    def result(self) -> DataFrame:
        return self.clean.read()


class RequestRoutingJob(StreamJob):
    """Route checkouts as they arrive, writing one row per request to the ``decisions`` table."""

    def __init__(self, spark: SparkSession, out_dir: str, router: Router):
        super().__init__(spark, out_dir)
        self.router = router
        self.decisions = self.table(DECISIONS, reach=("request_id", "request_id"))

    def process(self, batch_df: DataFrame, version: int) -> None:
        existing_df = self.decisions.read(
            version - 1, compute_covering_ranges(batch_df, "request_id")
        )
        new_requests_df = get_new_records(batch_df, existing_df, "request_id")
        self.decisions.commit(version, route_requests(new_requests_df, self.router))

    def result(self) -> DataFrame:
        return self.decisions.read()
