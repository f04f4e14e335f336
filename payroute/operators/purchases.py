"""Purchase session analysis: session lengths, retries and provider switches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from payroute.operators.features import summarize_with_first_attempt_features
from payroute.operators.rates import success_rates
from payroute.operators.sessions import NO_PRIOR_SUCCESS, Sessions, sessionize
from payroute.runtime import create_small_dataframe
from payroute.settings import DEFAULTS, Settings

PAGE_SIZE = 1000


def summarize_retries(sessions: Sessions) -> DataFrame:
    """Return one row with the counts and shares of single-attempt and multi-attempt purchases."""
    counts = sessions.attempts().selectExpr(
        "count_if(attempt_number = 1) AS n_sessions",
        "count_if(attempt_number = 2) AS n_multi",
    )
    return counts.selectExpr(
        "n_sessions",
        "n_sessions - n_multi AS n_single",
        "n_multi",
        "try_divide(n_sessions - n_multi, n_sessions) AS single_share",
        "try_divide(n_multi, n_sessions) AS multi_share",
    )


def count_sessions_by_length(sessions: Sessions) -> DataFrame:
    """Count sessions by length. N attempts give at most sqrt(2N) distinct lengths, so the global window is small."""
    lengths = sessions.summarize(expr("count(*) AS n_attempts"))
    counts = lengths.groupBy("n_attempts").agg(expr("count(*) AS n_sessions"))
    return counts.selectExpr("*", "n_sessions / sum(n_sessions) OVER () AS share")


def compute_success_by_attempt_number(
    sessions: Sessions, max_attempt: int = 12
) -> DataFrame:
    """Compute the success rate by attempt number, grouping all numbers above ``max_attempt`` as ``max_attempt + 1``."""
    return success_rates(
        sessions.attempts(),
        expr(f"least(attempt_number, {max_attempt + 1}) AS attempt_number"),
    )


def compute_switch_rate(sessions: Sessions) -> DataFrame:
    """Return two rows with the count and share of retried sessions that did and did not switch providers."""
    retried = sessions.where("attempt_number > 1").summarize(
        expr("bool_or(psp != previous.psp) AS switched")
    )
    counts = retried.selectExpr("count(*) AS n", "count_if(switched) AS n_switched")
    unpivoted = counts.selectExpr(
        "n",
        "stack(2, true, n_switched, false, n - n_switched) AS (switched, n_sessions)",
    )
    return unpivoted.selectExpr(
        "switched", "n_sessions", "try_divide(n_sessions, n) AS share"
    )


def compute_provider_transitions(sessions: Sessions) -> DataFrame:
    """Compute the frequency and success rate of each provider-to-provider transition after a failed attempt."""
    retries = sessions.attempts().where("previous.success = 0")
    rates = success_rates(
        retries, expr("previous.psp AS from_psp"), expr("psp AS to_psp")
    )
    return rates.selectExpr("*", "n / sum(n) OVER (PARTITION BY from_psp) AS share")


def _page_number_expr(size: int) -> Column:
    return expr(f"(attempt_number - 1) div {size} AS page")


def _collect_attempts() -> Column:
    sorted_attempts = "sort_array(collect_list(struct(attempt_number, struct(tx_id, psp, success) AS attempt)))"
    return expr(f"{sorted_attempts}.attempt AS attempts")


def build_purchase_records(
    sessions: Sessions, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per session with its first-attempt features and an array of all its attempts.

    Each session must fit in a single row. ``paginate_session_attempts`` has no such limit, and nothing
    else in the library depends on this layout.
    """
    columns = ["purchase_group", *settings.static_features, "n_rows", "attempts"]
    aggregates = expr("count(*) AS n_rows"), _collect_attempts()
    regular_part, *hot_key_parts = sessions.parts
    records = summarize_with_first_attempt_features(
        Sessions.of(regular_part), *aggregates, settings=settings
    ).selectExpr(*columns)
    for part in hot_key_parts:
        # Sort the pages of long sessions in parallel, so the final task only has to concatenate them.
        pages = summarize_with_first_attempt_features(
            Sessions.of(part),
            *aggregates,
            by=[_page_number_expr(PAGE_SIZE)],
            settings=settings,
        )
        merged = Sessions.of(pages).summarize(
            *(expr(f"max({name}) AS {name}") for name in settings.static_features),
            expr("sum(n_rows) AS n_rows"),
            expr(
                "flatten(sort_array(collect_list(struct(page, attempts))).attempts) AS attempts"
            ),
        )
        records = records.union(merged.selectExpr(*columns))
    return records


def paginate_session_attempts(
    sessions: Sessions, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Split each session's ordered attempts into zero-indexed pages of at most ``page_size`` attempts."""
    pages = sessions.summarize(
        expr("max(n_rows) AS n_rows"),
        _collect_attempts(),
        by=[_page_number_expr(page_size)],
    )
    return pages.select("purchase_group", "page", "n_rows", "attempts")


def compute_gap_sensitivity(
    log: DataFrame, gaps: Sequence[int], settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute session statistics for each session gap in ``gaps``, given in seconds.

    The log is sessionized once, at the smallest gap. Larger gaps only merge adjacent base sessions,
    and even the hottest key has at most one base session per ``min(gaps)`` seconds.
    """
    base_sessions = sessionize(log, replace(settings, session_gap_seconds=min(gaps)))
    linked_sessions = reduce(
        DataFrame.union,
        (_link_sessions_at_gaps(part, gaps) for part in base_sessions.parts),
    )
    totals = linked_sessions.groupBy("gap_seconds").agg(
        expr("count_if(n_before = 0) AS n_sessions"),
        expr("count_if(n_before < 2 AND n_before + n_rows >= 2) AS n_multi"),
        expr("count_if(success = 1 AND NOT was_won) AS n_successful"),
        expr("sum(IF(was_won, n_rows, n_rows - attempt_number)) AS n_after_success"),
        expr("max(n_before + n_rows) AS max_rows"),
    )
    all_gaps = create_small_dataframe(
        log.sparkSession, [(gap,) for gap in gaps], "gap_seconds int"
    )
    return all_gaps.join(totals, "gap_seconds", "left").fillna(0)


def _link_sessions_at_gaps(attempts: DataFrame, gaps: Sequence[int]) -> DataFrame:
    """Return each base session's first success, or its last attempt if none succeeded, once per ``gap_seconds``.

    ``n_before`` counts the attempts of earlier base sessions merged with it at that gap, and ``was_won`` is true
    if any of them succeeded. Both come from running aggregates per transaction key, so the merged sessions
    need no extra shuffle or in-memory table.
    """
    key_window = "PARTITION BY transaction_key ORDER BY first_ts"
    preceding_rows = f"({key_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    base_sessions = attempts.where(
        f"{NO_PRIOR_SUCCESS} AND (success = 1 OR attempt_number = n_rows)"
    ).selectExpr(
        "*",
        f"first_ts - max(last_ts) OVER {preceding_rows} AS pause",
        f"zeroifnull(sum(n_rows) OVER {preceding_rows}) AS place",
    )
    start_offsets = (
        f"max(IF(pause > INTERVAL '{gap}' SECOND, place, 0)) OVER ({key_window}) AS start_{gap}"
        for gap in gaps
    )
    with_offsets = base_sessions.selectExpr(
        "*",
        *start_offsets,
        f"max(IF(success = 1, place, NULL)) OVER {preceding_rows} AS last_won",
    )
    stack_args = ", ".join(
        f"{gap}, place - start_{gap}, (last_won >= start_{gap}) IS TRUE" for gap in gaps
    )
    return with_offsets.selectExpr(
        "success",
        "attempt_number",
        "n_rows",
        f"stack({len(gaps)}, {stack_args}) AS (gap_seconds, n_before, was_won)",
    )
