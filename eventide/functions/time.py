"""Durations, time shifts and UTC day buckets."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "ms": 1_000,
    "second": 1_000_000,
    "s": 1_000_000,
    "sec": 1_000_000,
    "minute": 60_000_000,
    "min": 60_000_000,
    "hour": 3_600_000_000,
    "h": 3_600_000_000,
    "day": 86_400_000_000,
    "d": 86_400_000_000,
}

_DURATION = re.compile(r"^\s*(\d+)\s*([a-z]+?)s?\s*$")


def duration_micros(value: str | int) -> int:
    """``"5 minutes"``, ``"10 seconds"``, ``"1 hour"`` or whole seconds, in microseconds."""
    if isinstance(value, int):
        return value * 1_000_000
    match = _DURATION.match(value.lower())
    if not match:
        raise ValueError(f"not a duration: {value!r}")
    amount, unit = match.groups()
    if unit not in _UNITS:
        raise ValueError(f"unknown time unit in {value!r}")
    return int(amount) * _UNITS[unit]


def micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def shift(ts: Column | str, delta_micros: int) -> Column:
    """The timestamp moved by a fixed number of microseconds."""
    return F.timestamp_micros(micros(ts) + F.lit(delta_micros))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(86_400_000_000)).cast("int"))
