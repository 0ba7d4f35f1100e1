"""Date and time arithmetic. Dates, weeks (starting on Monday) and months are in UTC."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("hour", "day", "week", "month", "quarter", "year")
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)


def to_micros(timestamp: datetime) -> int:
    """Convert a datetime to epoch microseconds, the format used for checkpoints."""
    return (timestamp - EPOCH) // MICROSECOND


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + micros * MICROSECOND


def interval(duration: timedelta) -> Column:
    """Convert a duration to an exact interval that can be added to a timestamp."""
    return F.expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days between two UTC dates."""
    return F.datediff(end, start)


def hour_boundaries_between(start: Column, end: Column) -> Column:
    """Count the hour boundaries crossed between two timestamps, e.g. 1 for 10:59 to 11:01."""
    return F.timestamp_diff(
        "HOUR", F.date_trunc("hour", start), F.date_trunc("hour", end)
    )


def bucket_number(
    timestamp: Column, duration: timedelta, origin: datetime = EPOCH
) -> Column:
    """Return the index of the fixed-width time bucket containing `timestamp`, counting from 0 at `origin`."""
    width = F.lit(duration // MICROSECOND)
    elapsed = F.unix_micros(timestamp) - to_micros(origin)
    return F.call_function("div", elapsed - F.pmod(elapsed, width), width)


def period_start(timestamp: Column | str, grain: str) -> Column:
    """Truncate `timestamp` to the start of its period: a timestamp for the hour grain, otherwise a date."""
    if grain not in GRAINS:
        raise ValueError(f"unknown time grain {grain!r}; choose from {GRAINS}")
    if grain == "hour":
        return F.date_trunc(grain, timestamp)
    return (
        F.to_date(timestamp) if grain == "day" else F.trunc(F.to_date(timestamp), grain)
    )


def explode_periods(day: Column | str, grains: Sequence[str]) -> Column:
    """Return a generator expression that emits one `(grain, period_start)` row per grain."""
    return F.inline(
        F.array(
            *(
                F.struct(
                    F.lit(g).alias("grain"), period_start(day, g).alias("period_start")
                )
                for g in grains
            )
        )
    )
