"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from itertools import groupby


def iso_weekday(date: str) -> str:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return f"(weekday({date}) + 1)"


def is_weekend(date: str) -> str:
    """Check whether the date is a Saturday or a Sunday."""
    return f"({iso_weekday(date)} IN (6, 7))"


def week_start(date: str) -> str:
    """Truncate the date to the Monday of its week."""
    return f"trunc({date}, 'week')"


def decade(date: str) -> str:
    """Return the year rounded down to a multiple of ten."""
    return f"(year({date}) - pmod(year({date}), 10))"


def whole_seconds(interval: str) -> str:
    """Convert a timestamp difference to seconds, truncating fractional seconds."""
    return f"cast({interval} AS bigint)"


def hour_start(timestamp: str) -> str:
    """Truncate a `timestamp_ntz` to the hour. Avoids `date_trunc`, which uses the session time zone."""
    midnight = f"cast(cast({timestamp} AS date) AS timestamp_ntz)"
    return f"({midnight} + make_dt_interval(0, hour({timestamp})))"


def is_on_days(timestamp: str, days: Iterable[date]) -> str:
    """Check whether the timestamp falls on one of `days`, using ranges to allow Parquet predicate pushdown."""
    indexed_days = enumerate(sorted(days))
    consecutive_runs = (
        [day for _, day in run]
        for _, run in groupby(indexed_days, lambda pair: pair[1].toordinal() - pair[0])
    )
    range_predicates = [
        f"{timestamp} BETWEEN TIMESTAMP_NTZ '{run[0]}' AND TIMESTAMP_NTZ '{run[-1]} 23:59:59.999999'"
        for run in consecutive_runs
    ]
    return f"({' OR '.join(range_predicates) or 'false'})"
