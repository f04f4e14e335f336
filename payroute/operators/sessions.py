"""Infer purchases ("sessions") from a log that has no customer or order id.

Attempts with the same amount, country and card share a transaction key. Within a key, inactivity
longer than the session gap starts a new session; a success does not end one, and there is no length limit.

Most keys are small and need only one shuffle and one sort. A promoted offer, however, can put
a third of the log in a single session. Such hot keys are split into time buckets no longer than the
gap, so that no session can start mid-bucket. The buckets are pre-aggregated, the aggregates are linked into
sessions by the same windows that link individual attempts, and rows are then numbered within each bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from payroute.functions.clock import compact_timestamp, time_bucket
from payroute.functions.literals import sql_text
from payroute.operators.ordering import add_range_partitions
from payroute.operators.quality import valid_attempts
from payroute.runtime import get_shuffle_partitions, repartition_by, staged
from payroute.settings import DEFAULTS, Settings
from payroute.sources.tables import ATTEMPTS

# Composite key of a session; ``purchase_group`` is its string form.
SESSION_KEY = ("transaction_key", "first_ts")

# An attempt was necessary only if all earlier attempts in its session failed.
NO_PRIOR_SUCCESS = "n_previous_failures = n_previous_attempts"

# Fallback bucket width, used when buckets as wide as the session gap would still overload a task.
NARROW_BUCKET_SECONDS = 5

# Expected number of sampled rows for a key right at the hot-key threshold.
SAMPLE_ROWS_PER_HOT_KEY = 200


def transaction_key() -> Column:
    """Build a valid attempt's key from its amount, country and card, e.g. ``49.90_Germany_Master``."""
    return F.expr("concat_ws('_', string(amount), country, card)")


def extract_country_and_card(country_length: str) -> list[str]:
    """Return expressions that parse country and card from ``transaction_key``. Either may contain underscores."""
    start = "instr(transaction_key, '_') + 1"
    return [
        f"substr(transaction_key, {start}, {country_length}) AS country",
        f"substr(transaction_key, {start} + {country_length} + 1) AS card",
    ]


def purchase_group() -> Column:
    """Build the session id from the transaction key and the timestamp of the first attempt."""
    return F.expr(f"concat(transaction_key, '_', {compact_timestamp('first_ts')})")


def first_attempt_value(value: str, alias: str) -> Column:
    """Return an aggregate for the numeric ``value`` of a session's first attempt. Strings would force a sort."""
    return F.expr(f"max(IF(attempt_number = 1, {value}, NULL)) AS {alias}")


@dataclass(frozen=True)
class Sessions:
    """Valid attempts annotated with their session and their position in it.

    Besides the log's columns, every attempt has the following; Spark computes only the ones that are used:

    * ``transaction_key``, ``new_group`` (follows an inactivity gap) and ``group_id`` (running count of gaps);
    * the 1-based ``attempt_number``, the history features, and ``previous``, a struct with the ``psp``
      and ``success`` of the previous attempt in the session;
    * the session-level ``first_ts``, ``last_ts``, ``n_rows`` and ``any_success``.

    Regular and hot keys stay in separate ``parts``, because the regular part is already partitioned by
    key and can be aggregated per session without another shuffle. ``estimated_rows`` is the log's
    approximate row count, used to choose between plans; it is 0 if the log is small or its size is unknown.
    """

    parts: tuple[DataFrame, ...]
    estimated_rows: int = 0

    @classmethod
    def of(cls, attempts: DataFrame, estimated_rows: int = 0) -> Sessions:
        """Wrap attempts that are already sessionized, such as those read back from a table."""
        return cls((attempts,), estimated_rows)

    def attempts(self) -> DataFrame:
        """Return one row per attempt, with ``purchase_group``."""
        return reduce(DataFrame.unionByName, self.parts).withColumn(
            "purchase_group", purchase_group()
        )

    def where(self, condition: Column | str) -> Sessions:
        """Filter the attempts. Their session columns still describe the unfiltered sessions."""
        return Sessions(
            tuple(part.where(condition) for part in self.parts), self.estimated_rows
        )

    def summarize(
        self, *aggregates: Column, by: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Aggregate per session and ``by`` value, including ``purchase_group``, ``transaction_key`` and ``first_ts``."""
        summaries = (
            part.groupBy(*SESSION_KEY, *by).agg(*aggregates) for part in self.parts
        )
        return reduce(DataFrame.unionByName, summaries).withColumn(
            "purchase_group", purchase_group()
        )


def sessionize(log: DataFrame, settings: Settings = DEFAULTS) -> Sessions:
    """Group the valid attempts of ``log`` into sessions, ordered by ``tmsp`` and then ``tx_id``.

    A compacted ``log`` has the columns ``stands_for`` and ``until``. Each row then represents ``stands_for``
    attempts of one session, the last of them at ``until``; see ``operators.upkeep.compact_sessions``.
    """
    span_columns = ["stands_for", "until"] if _is_compacted(log) else []
    df = (
        valid_attempts(log)
        .selectExpr(*ATTEMPTS.columns, *span_columns)
        .withColumn("transaction_key", transaction_key())
    )

    n_rows, hot_amounts, bucket_seconds = _estimate_load(log, settings)
    n_tasks = settings.tasks_for(n_rows)
    if not hot_amounts:
        return Sessions((_sessionize_regular_keys(df, n_tasks, settings),), n_rows)

    # Identify hot keys by amount alone so that the filter is pushed down to the scan.
    is_hot = f"amount IN ({', '.join(map(str, hot_amounts))})"
    # Hot-key rows are read more than once; stage them to avoid a full scan of the log each time.
    hot_df = df.where(is_hot) if log.is_cached else staged(df.where(is_hot))
    bucket = time_bucket("tmsp", bucket_seconds or settings.session_gap_seconds)
    if bucket_seconds is None:
        # Time buckets alone cannot split a burst within seconds or a heavily duplicated row.
        hot_df = add_range_partitions(
            hot_df, ["transaction_key", *_get_attempt_sort_keys(hot_df)]
        )
        bucket = f"struct({bucket} AS time, serial div {max(settings.hot_key_min_rows, 1)} AS stretch)"
    regular_df = _sessionize_regular_keys(df.where(f"NOT {is_hot}"), n_tasks, settings)
    return Sessions(
        (
            regular_df,
            _sessionize_hot_keys(
                hot_df.selectExpr("*", f"{bucket} AS cell"), n_tasks, settings
            ),
        ),
        n_rows,
    )


def _estimate_load(
    log: DataFrame, settings: Settings
) -> tuple[int, list[Decimal], int | None]:
    """Estimate the row count, the amounts of the hot keys, and the widest time bucket that fits in a task.

    The estimate comes from a sample. It only decides which of two equivalent plans a key uses, so
    it cannot change a result. A hot key holds over a quarter of an average shuffle partition, which
    limits hot keys to four per partition, or it is among the largest keys and fills a task by itself.
    """
    fraction = min(1.0, SAMPLE_ROWS_PER_HOT_KEY / max(settings.hot_key_min_rows, 1))
    max_hot_keys = 4 * get_shuffle_partitions(log.sparkSession)
    widths = {
        "wide": settings.session_gap_seconds,
        "narrow": min(settings.session_gap_seconds, NARROW_BUCKET_SECONDS),
    }
    buckets = (
        f"{time_bucket('tmsp', seconds)} AS {name}" for name, seconds in widths.items()
    )
    sample = log.sample(fraction, seed=0).where(
        "amount IS NOT NULL AND tmsp IS NOT NULL"
    )
    counts = (
        sample.selectExpr("struct(amount, hash(country, card)) AS key", *buckets)
        .rollup("key", *widths)
        .count()
    )
    large_groups = counts.where(f"count > {settings.hot_key_min_rows * fraction}")
    top_groups = large_groups.orderBy(desc("count")).take(
        1 + max_hot_keys * (1 + len(widths))
    )

    # The rollup row with the highest count is the grand total.
    n_rows = round(top_groups[0]["count"] / fraction) if top_groups else 0
    n_splits = max(max_hot_keys, settings.tasks_for(n_rows))
    hot_groups = [
        group
        for group in top_groups
        if group.key and group["count"] * n_splits > top_groups[0]["count"]
    ]
    usable_widths = [
        seconds
        for name, seconds in widths.items()
        if all(group[name] is None for group in hot_groups)
    ]
    return (
        n_rows,
        sorted({group.key.amount for group in hot_groups}),
        max(usable_widths, default=None),
    )


def _is_compacted(df: DataFrame) -> bool:
    return "stands_for" in df.columns


def _get_attempt_sort_keys(df: DataFrame) -> list[str]:
    """Return the sort columns within a key. A row that also represents later attempts sorts after its duplicates."""
    return ["tmsp", "tx_id", "stands_for"] if _is_compacted(df) else ["tmsp", "tx_id"]


def _as_runs(df: DataFrame, settings: Settings) -> DataFrame:
    """Convert each row to a run for ``_link_runs`` by adding its end time and its increment to each history feature."""
    with_span = (
        df
        if _is_compacted(df)
        else df.selectExpr("*", "1 AS stands_for", "tmsp AS until")
    )
    return with_span.selectExpr(
        "*",
        "struct(psp, success) AS closing",
        "stands_for AS adds_n_previous_attempts",
        "1 - success AS adds_n_previous_failures",
        *(
            f"int(psp = {sql_text(psp)}) AS adds_{counter}"
            for psp, counter in settings.tried_counters.items()
        ),
    )


def _link_runs(runs: DataFrame, order_by: str, settings: Settings) -> DataFrame:
    """Link runs of attempts into sessions and give each run the session columns of its first attempt.

    A run spans ``tmsp`` to ``until`` with no inactivity gap, and carries its attempt counts and
    its last attempt as ``closing``. History features are the key's running totals minus the totals
    at the session's start, so they all share one sort.
    """
    counters = settings.history_features
    key_window = f"PARTITION BY transaction_key ORDER BY {order_by}"
    preceding_window = (
        f"({key_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    session_window = "(PARTITION BY transaction_key, first_ts)"

    running_totals = runs.selectExpr(
        "*",
        f"tmsp > max(until) OVER {preceding_window} + INTERVAL '{settings.session_gap_seconds}' SECOND AS paused",
        f"lag(closing) OVER ({key_window}) AS key_previous",
        *(
            f"zeroifnull(sum(adds_{name}) OVER {preceding_window}) AS key_{name}"
            for name in counters
        ),
    )
    is_session_start = "paused IS NOT FALSE"
    linked = running_totals.selectExpr(
        *runs.columns,
        "paused IS TRUE AS new_group",
        f"count_if(paused) OVER ({key_window}) AS group_id",
        f"max(IF({is_session_start}, tmsp, NULL)) OVER ({key_window}) AS first_ts",
        f"IF({is_session_start}, NULL, key_previous) AS previous",
        *(
            f"key_{name} - max(IF({is_session_start}, key_{name}, 0)) OVER ({key_window}) AS {name}"
            for name in counters
        ),
    )
    return linked.selectExpr(
        "*",
        f"max(until) OVER {session_window} AS last_ts",
        f"sum(adds_n_previous_attempts) OVER {session_window} AS n_rows",
        f"max(success) OVER {session_window} = 1 AS any_success",
    )


def _sessionize_regular_keys(
    df: DataFrame, n_tasks: int, settings: Settings
) -> DataFrame:
    """Sessionize keys that fit in one task, treating each attempt as its own run."""
    sort_keys = _get_attempt_sort_keys(df)
    # Sorting first keeps the derived columns out of the shuffle and the sort.
    sorted_df = repartition_by(df, "transaction_key", n_tasks).sortWithinPartitions(
        "transaction_key", *sort_keys
    )
    return _select_output_columns(
        _link_runs(_as_runs(sorted_df, settings), ", ".join(sort_keys), settings),
        settings,
    )


def _sessionize_hot_keys(df: DataFrame, n_tasks: int, settings: Settings) -> DataFrame:
    """Sessionize hot keys with one run per bucket, so that no window processes more than one bucket of attempts."""
    order_by = ", ".join(_get_attempt_sort_keys(df))
    by_bucket = _as_runs(df, settings).groupBy("transaction_key", "cell")
    bucket_runs = by_bucket.agg(
        F.expr("min(tmsp) AS tmsp"),
        F.expr("max(until) AS until"),
        F.expr("max(success) AS success"),
        F.expr(f"max_by(closing, struct({order_by})) AS closing"),
        *(
            F.expr(f"sum(adds_{name}) AS adds_{name}")
            for name in settings.history_features
        ),
    )
    bucket_start_state = _link_runs(bucket_runs, "cell", settings).select(
        "transaction_key", "cell", *_get_session_columns(settings)
    )

    bucket_window = f"PARTITION BY transaction_key, cell ORDER BY {order_by}"
    preceding_window = (
        f"({bucket_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    row_exprs = {
        "new_group": f"new_group AND row_number() OVER ({bucket_window}) = 1",
        "previous": f"coalesce(lag(closing) OVER ({bucket_window}), previous)",
        **{
            name: f"{name} + zeroifnull(sum(adds_{name}) OVER {preceding_window})"
            for name in settings.history_features
        },
    }
    # Set the partition count explicitly: hot-key rows compress so well that Spark would coalesce them into too few tasks.
    repartitioned = df.repartition(
        max(n_tasks, get_shuffle_partitions(df.sparkSession)), "transaction_key", "cell"
    )
    joined = _as_runs(repartitioned, settings).join(
        bucket_start_state, ["transaction_key", "cell"]
    )
    return _select_output_columns(
        joined.withColumns({name: F.expr(expr) for name, expr in row_exprs.items()}),
        settings,
    )


def _get_session_columns(settings: Settings) -> list[str]:
    session_level_columns = ["first_ts", "last_ts", "n_rows", "any_success"]
    return [
        "new_group",
        "group_id",
        "previous",
        *settings.history_features,
        *session_level_columns,
    ]


def _select_output_columns(df: DataFrame, settings: Settings) -> DataFrame:
    return df.selectExpr(
        *ATTEMPTS.columns,
        "transaction_key",
        "n_previous_attempts + 1 AS attempt_number",
        *_get_session_columns(settings),
    )
