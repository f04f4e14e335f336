"""Split purchases into train and test sets and assign cross-validation folds.

Both are planned from a few small aggregates and then applied using each session's seeded hash.
This avoids a global sort of sessions, and assigning attempts to a split or fold needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from payroute.functions.draws import RANDOM_BITS, session_random_int
from payroute.operators.rates import count_outcomes
from payroute.runtime import cached, create_small_dataframe, staged
from payroute.settings import DEFAULTS, Settings

# Each pass of the threshold search narrows the hash range by this many bits.
SEARCH_BITS = 12

# Hash buckets per provider, chosen so that each bucket is well below the 1% tolerance for fold imbalance.
N_BUCKETS = 2048
# A bucket is skewed if it exceeds HEAVY_LOT_SHARE of a provider's successes or failures.
# Sessions in a skewed bucket that exceed LARGE_SESSION_SHARE get a dedicated bucket.
HEAVY_LOT_SHARE = 0.005
LARGE_SESSION_SHARE = 0.001


def build_split_expr(sessions: DataFrame, settings: Settings = DEFAULTS) -> str:
    """Build SQL that assigns 'train' or 'test' to any row with the columns of ``sessions``.

    ``sessions`` has one row per session with ``transaction_key``, ``first_ts`` and ``any_success``. The test
    set gets exactly the configured share of sessions, rounded up and stratified by ``any_success``.
    """
    draw = session_random_int(settings.seed, "split")
    with cached(sessions.selectExpr("any_success", f"{draw} AS draw")) as draws:
        thresholds = _find_test_thresholds(draws, Fraction(str(settings.test_share)))
    return f"IF({draw} <= IF(any_success, {thresholds[True] - 1}L, {thresholds[False] - 1}L), 'test', 'train')"


def _find_test_thresholds(draws: DataFrame, test_share: Fraction) -> dict[bool, int]:
    """Find the exclusive upper bound on ``draw`` that selects exactly each stratum's test quota.

    The search takes four passes for a trillion sessions.
    """

    def collect_histogram(df: DataFrame, shift: int) -> list[Row]:
        return sorted(
            df.groupBy("any_success", expr(f"shiftright(draw, {shift})"))
            .count()
            .collect()
        )

    shift = RANDOM_BITS - SEARCH_BITS
    counts = collect_histogram(draws, shift)
    n_total = sum(n for *_, n in counts)
    n_successful = sum(n for stratum, _, n in counts if stratum)
    n_test = math.ceil(n_total * test_share)
    # Remaining test quota per stratum. The successful stratum's quota is rounded half up.
    remaining = {True: (2 * n_test * n_successful + n_total) // max(2 * n_total, 1)}
    remaining[False] = n_test - remaining[True]

    thresholds = {True: 0, False: 0}
    while True:
        # Include whole buckets while they fit the quota, then subdivide the first one that exceeds it.
        boundary_filters = {}
        for stratum, bucket, n in counts:
            if stratum in boundary_filters or remaining[stratum] == 0:
                continue
            if n > remaining[stratum]:
                boundary_filters[stratum] = (
                    f"(any_success = {stratum} AND shiftright(draw, {shift}) = {bucket})"
                )
            else:
                remaining[stratum] -= n
                thresholds[stratum] = (bucket + 1) << shift
        if not boundary_filters or shift == 0:
            return thresholds
        shift = max(shift - SEARCH_BITS, 0)
        counts = collect_histogram(
            draws.where(" OR ".join(boundary_filters.values())), shift
        )


def summarize_splits(sessions: DataFrame) -> DataFrame:
    """Compute each split's size and success rate from sessions with ``split``, ``n_rows`` and ``n_success``."""
    totals = sessions.groupBy("split").agg(
        expr("count(*) AS n_sessions"),
        expr("count_if(n_success > 0) AS n_successful"),
        expr("avg(int(n_success > 0)) AS session_rate"),
        expr("sum(n_rows) AS n_attempts"),
        expr("sum(n_success) / sum(n_rows) AS attempt_rate"),
    )
    splits = create_small_dataframe(
        sessions.sparkSession, [("train",), ("test",)], "split string"
    )
    return splits.join(totals, "split", "left").fillna(
        0, ["n_sessions", "n_successful", "n_attempts"]
    )


@dataclass(frozen=True)
class FoldAssignment:
    """Assigns sessions to folds by hash bucket. ``placed`` maps each provider and bucket (``lot``) to a fold.

    Very large sessions get dedicated buckets with negative IDs, so they can be assigned to folds independently.
    """

    placed: DataFrame
    settings: Settings

    @classmethod
    def plan(cls, counts: DataFrame, settings: Settings = DEFAULTS) -> FoldAssignment:
        """Plan folds stratified by outcome, given ``n_rows`` and ``n_success`` per ``psp`` and session or attempt.

        The same greedy algorithm is used at any scale: each bucket, largest first, goes to the fold with the
        lowest share of the outcomes it contains. This takes one aggregation, a second over the sessions in
        skewed buckets if there are any, and then one task of a few thousand rows per provider.
        """
        n_folds = settings.n_folds

        def assign_folds(buckets: pa.Table) -> pa.Table:
            outcomes = (buckets[name].to_numpy() for name in ("failures", "successes"))
            shares = zip(
                *((n / max(n.sum(), 1)).tolist() for n in outcomes),
                buckets["lot"].to_pylist(),
                strict=True,
            )
            fold_shares = [(0.0, 0.0)] * n_folds
            bucket_to_fold = {}
            for failure_share, success_share, bucket in sorted(
                shares, key=lambda share: (-max(share[:2]), share[2])
            ):
                loads = [
                    failure_share * fold_failure + success_share * fold_success
                    for fold_failure, fold_success in fold_shares
                ]
                fold = bucket_to_fold[bucket] = loads.index(min(loads))
                fold_shares[fold] = (
                    fold_shares[fold][0] + failure_share,
                    fold_shares[fold][1] + success_share,
                )
            fold_ids = pa.array(
                [bucket_to_fold[bucket] for bucket in buckets["lot"].to_pylist()],
                pa.int32(),
            )
            return buckets.select(["psp", "lot"]).append_column("fold", fold_ids)

        outcomes = "n_rows - n_success AS failures", "n_success AS successes"
        buckets = _count_outcomes_by_bucket(
            counts.select("psp", *_bucket_columns(settings), *map(expr, outcomes))
        )
        return cls(
            staged(
                buckets.groupBy("psp").applyInArrow(
                    assign_folds, "psp string, lot bigint, fold int"
                )
            ),
            settings,
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``fold`` to rows from the planned sessions. Requires ``psp``, ``transaction_key`` and ``first_ts``."""
        # Safe to broadcast: at most N_BUCKETS + 2 / LARGE_SESSION_SHARE rows per provider in the fee schedule.
        dedicated_buckets = broadcast(
            self.placed.where("lot < 0").toDF("psp", "own_lot", "own_fold")
        )
        joined = df.select("*", *_bucket_columns(self.settings)).join(
            broadcast(self.placed), ["psp", "lot"], "left"
        )
        fold = expr("coalesce(own_fold, fold) AS fold")
        return joined.join(dedicated_buckets, ["psp", "own_lot"], "left").select(
            *df.columns, fold
        )


def _bucket_columns(settings: Settings) -> tuple[Column, Column]:
    """Return a session's shared bucket ID (``lot``) and the dedicated ID (``own_lot``) used if it is large."""
    draw = session_random_int(settings.seed, "fold", "psp")
    return expr(f"{draw} % {N_BUCKETS} AS lot"), expr(f"-1 - {draw} AS own_lot")


def _count_outcomes_by_bucket(df: DataFrame) -> DataFrame:
    """Sum ``failures`` and ``successes`` per ``psp`` and ``lot`` after moving large sessions to dedicated buckets."""

    def sum_outcomes(counts: DataFrame, *by: str) -> DataFrame:
        return counts.groupBy("psp", *by).agg(
            *(F.sum(name).alias(name) for name in ("failures", "successes"))
        )

    def exceeds_share(share: float) -> str:
        return (
            f"failures > {share} * all_failures OR successes > {share} * all_successes"
        )

    # Materialize the aggregate so that its two consumers do not each recompute it.
    bucket_counts = staged(sum_outcomes(df, "lot"))
    totals = (
        f"sum({name}) OVER (PARTITION BY psp) AS all_{name}"
        for name in ("failures", "successes")
    )
    # Safe to broadcast: at most 2 / HEAVY_LOT_SHARE buckets per provider are skewed.
    skewed = broadcast(
        bucket_counts.selectExpr("*", *totals)
        .where(exceeds_share(HEAVY_LOT_SHARE))
        .drop("failures", "successes")
    )
    sessions = sum_outcomes(
        df.join(skewed, ["psp", "lot"]),
        "lot",
        "own_lot",
        "all_failures",
        "all_successes",
    )
    adjustment_expr = (
        "stack(2, lot, -failures, -successes, own_lot, failures, successes)"
    )
    adjustments = sessions.where(exceeds_share(LARGE_SESSION_SHARE)).selectExpr(
        "psp", adjustment_expr
    )
    return sum_outcomes(bucket_counts.union(adjustments).repartition("psp"), "lot")


def reindex_by_provider(
    df: DataFrame, providers: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Return rows for exactly ``providers``. Missing providers get 0 in ``count_cols`` and nulls elsewhere."""
    providers_df = create_small_dataframe(
        df.sparkSession, [(psp,) for psp in providers], "psp string"
    )
    return providers_df.join(df, "psp", "left").fillna(0, list(count_cols))


def compute_segment_sizes(
    attempts: DataFrame, providers: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Count attempts and outcomes per provider, and flag the providers with enough data to train a model."""
    counts = count_outcomes(attempts.where(col("psp").isin(list(providers))), "psp")
    reindexed = reindex_by_provider(counts, providers, ["n", "n_success"])
    segments = reindexed.selectExpr(
        "*", "int(n_success > 0) + int(n_success < n) AS n_classes"
    )
    return segments.selectExpr(
        "*", f"n >= {settings.min_training_rows} AND n_classes = 2 AS trainable"
    )


def compute_class_weights(attempts: DataFrame, by: str) -> DataFrame:
    """Compute balanced class weights, so both outcomes have the same total weight within each ``by`` group."""
    counts = attempts.groupBy(by, "success").agg(expr("count(*) AS n"))
    return counts.selectExpr("*", f"avg(n) OVER (PARTITION BY {by}) / n AS weight")
