"""Model feature definitions shared by logged attempts, purchases and new checkout requests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from payroute.functions.clock import (
    DAY_PARTS,
    calendar_fields,
    day_part,
    day_part_index,
)
from payroute.functions.literals import sql_text
from payroute.operators.sessions import Sessions, first_attempt_value
from payroute.settings import DEFAULTS, Settings

ATTEMPT_KEY = ["purchase_group", "attempt_number", "tx_id"]

# Checkout timestamp format: dd.MM.yyyy (day first), one or more spaces, HH:mm:ss. Year 0000 is invalid.
REQUEST_TIME_PATTERN = (
    r"\A[0-9]{2}\.[0-9]{2}\.(?!0000)[0-9]{4} +[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def one_hot(column: str, flag_names: Mapping[str, str]) -> dict[str, str]:
    """Build a 0/1 flag for each category in ``flag_names``. Nulls and values with no exact match give all zeros."""
    return {
        name: f"int({column} <=> {sql_text(category)})"
        for category, name in flag_names.items()
    }


def _payment_flags(settings: Settings) -> dict[str, str]:
    return one_hot("country", settings.country_flags) | one_hot(
        "card", settings.card_flags
    )


def _payment_features(settings: Settings) -> dict[str, str]:
    return {"amount": "amount", "secured_3d": "secured_3d"} | _payment_flags(settings)


def _time_features(timestamp: str) -> dict[str, str]:
    day_parts = {
        f"is_{part}": f"int({day_part_index(timestamp)} = {index})"
        for index, part in enumerate(DAY_PARTS)
    }
    return calendar_fields(timestamp) | day_parts


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def with_calendar(log: DataFrame) -> DataFrame:
    """Add the calendar fields of ``tmsp`` and its time-of-day period under both boundary conventions."""
    periods = {
        "time_period": day_part("tmsp"),
        "time_period_left": day_part("tmsp", "left"),
    }
    return log.selectExpr("*", *_alias_expressions(calendar_fields("tmsp") | periods))


def with_static_features(
    attempts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    return attempts.selectExpr(
        "*", *_alias_expressions(_time_features("tmsp") | _payment_flags(settings))
    )


def with_features(sessions: Sessions, settings: Settings = DEFAULTS) -> DataFrame:
    """Return every attempt with its log columns, session columns and features."""
    return with_static_features(sessions.attempts(), settings)


def get_feature_columns(settings: Settings = DEFAULTS) -> list[str]:
    return [*ATTEMPT_KEY, "tmsp", "psp", "success", *settings.features]


def feature_table(sessions: Sessions, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per valid attempt. Features do not leak the attempt's own outcome or later attempts."""
    return with_features(sessions, settings).selectExpr(*get_feature_columns(settings))


def summarize_with_first_attempt_features(
    sessions: Sessions,
    *aggregates: Column,
    by: Sequence[Column] = (),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run ``Sessions.summarize`` and add the static features of each session's first attempt."""
    first_values = (
        first_attempt_value(expr, name)
        for name, expr in _payment_features(settings).items()
    )
    return sessions.summarize(*first_values, *aggregates, by=by).selectExpr(
        "*", *_alias_expressions(_time_features("first_ts"))
    )


def build_retry_features(
    failures: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build features for the retry after each row of ``failures``, which must be their sessions' leading attempts.

    Static features come from the session's first attempt; history features include the current failure.
    """
    running_window = "OVER (PARTITION BY purchase_group ORDER BY attempt_number ROWS UNBOUNDED PRECEDING)"
    first_values = {
        name: f"first({expr}) {running_window}"
        for name, expr in _payment_features(settings).items()
    }
    history = {
        "n_previous_attempts": "attempt_number",
        "n_previous_failures": "attempt_number",
    }
    history |= {
        name: f"count_if(psp = {sql_text(psp)}) {running_window}"
        for psp, name in settings.tried_counters.items()
    }
    return failures.selectExpr(
        *ATTEMPT_KEY,
        *_alias_expressions(first_values | _time_features("first_ts") | history),
    )


def parse_requests(requests: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add first-attempt features and ``fault``, the name of the request's first invalid column (null if valid).

    This is a stateless projection, so it also works on streaming DataFrames.
    """
    iso_text = "concat(substr(tmsp, 7, 4), '-', substr(tmsp, 4, 2), '-', left(tmsp, 2), ' ', right(tmsp, 8))"
    checkout_ts = f"IF(tmsp RLIKE r'{REQUEST_TIME_PATTERN}', try_cast({iso_text} AS timestamp_ntz), NULL) AS checkout_ts"
    validation_expr = """CASE
        WHEN checkout_ts IS NULL THEN 'tmsp'
        WHEN country IS NULL THEN 'country'
        WHEN amount IS NULL THEN 'amount'
        WHEN secured_3d IS NULL OR secured_3d NOT IN (0, 1) THEN 'secured_3d'
        WHEN card IS NULL THEN 'card' END AS fault"""
    features = (
        _time_features("checkout_ts")
        | _payment_flags(settings)
        | dict.fromkeys(settings.history_features, "0L")
    )
    return requests.selectExpr("*", checkout_ts).selectExpr(
        "*", validation_expr, *_alias_expressions(features)
    )


def get_valid_requests(requests: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Deduplicate redelivered requests and return one feature row per valid request."""
    parsed = parse_requests(requests.distinct(), settings)
    return parsed.where("fault IS NULL").selectExpr("request_id", *settings.features)
