"""SQL expressions for wall-clock (``TIMESTAMP_NTZ``) timestamps.

``date_format``, ``date_trunc`` and ``unix_micros`` first convert such timestamps to the session time
zone, which shifts values in a daylight saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from typing import Literal

from payroute.functions.literals import sql_element_at, sql_texts

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Six-hour buckets, starting at midnight.
DAY_PARTS = ("night", "morning", "afternoon", "evening")


def calendar_fields(timestamp: str) -> dict[str, str]:
    """Return expressions for the hour, day of week (Monday is 0), day of month and weekend flag."""
    return {
        "hour": f"hour({timestamp})",
        "day_of_week": f"weekday({timestamp})",
        "day_of_month": f"day({timestamp})",
        "is_weekend": f"int(weekday({timestamp}) >= 5)",
    }


def day_part_index(timestamp: str, closed: Literal["right", "left"] = "right") -> str:
    """Return the index into ``DAY_PARTS`` for ``timestamp``.

    Hours 6, 12 and 18 fall in the earlier bucket if ``closed`` is "right", which matches model
    training, and in the later bucket if it is "left".
    """
    shift = {"right": 1, "left": 0}[closed]
    # div truncates toward zero, which keeps hour 0 in the first bucket.
    return f"int((hour({timestamp}) - {shift}) div 6)"


def day_part(timestamp: str, closed: Literal["right", "left"] = "right") -> str:
    return sql_element_at(sql_texts(DAY_PARTS), day_part_index(timestamp, closed))


def weekday_name(day_of_week: str) -> str:
    return sql_element_at(sql_texts(WEEKDAYS), day_of_week)


def time_bucket(timestamp: str, seconds: int) -> str:
    """Return the index of the tumbling window of length ``seconds`` that contains ``timestamp``."""
    return f"(({timestamp} - TIMESTAMP_NTZ '0001-01-01 00:00:00') div INTERVAL '{seconds}' SECOND)"


def hour_start(timestamp: str) -> str:
    return f"CAST(date({timestamp}) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp}))"


def compact_timestamp(timestamp: str) -> str:
    """Format ``timestamp`` as yyyyMMdd_HHmmss, truncating fractional seconds."""
    return f"""concat(
        lpad(string(year({timestamp}) * 10000 + month({timestamp}) * 100 + day({timestamp})), 8, '0'), '_',
        lpad(string(hour({timestamp}) * 10000 + minute({timestamp}) * 100 + second({timestamp})), 6, '0'))"""
