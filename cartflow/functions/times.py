"""UTC date and time arithmetic. Uses epoch microseconds, so results are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_MAX_EPOCH_MICROS = (
    2**63 // 10**6 * 10**6
)  # Maximum timestamp, truncated to whole seconds.
_EPOCH_WEEKDAY = 3  # 1970-01-01 was a Thursday, and Monday is 0.


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def run_timestamp(now: datetime | None = None) -> Column:
    """Return the audit timestamp for a run's rows: ``now`` if given, otherwise the processing time."""
    return F.current_timestamp() if now is None else F.lit(now)


def shift_time(ts: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by an exact duration, clamping on overflow. Unlike interval addition, this ignores DST."""
    bound = _MAX_EPOCH_MICROS if offset > timedelta(0) else -_MAX_EPOCH_MICROS
    shifted = F.try_add(F.unix_micros(ts), F.lit(to_micros(offset)))
    return F.timestamp_micros(F.coalesce(shifted, F.when(F.isnotnull(ts), bound)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier.

    The result is a double (exact up to 285 years) because the difference between two timestamps can overflow a long.
    """
    start = F.unix_micros(start)
    end = F.unix_micros(end)
    return F.coalesce(
        F.try_subtract(end, start).cast("double"), end.cast("double") - start
    )


def span_minutes(start: Column | str, end: Column | str) -> Column:
    """Return the minutes from ``start`` to ``end``, after truncating both to whole seconds."""
    return (F.unix_seconds(end) - F.unix_seconds(start)) / 60


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding down even for negative dividends."""
    return F.call_function("div", dividend, F.lit(divisor)) - (
        dividend % F.lit(divisor) < 0
    ).cast("int")


def period_number(ts: Column | str, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the epoch."""
    return floor_divide(F.unix_micros(ts), to_micros(duration))


def period_start(index: Column, duration: timedelta) -> Column:
    """Return the start timestamp for a ``period_number`` index, clamped to the minimum timestamp."""
    underflows = index < -(_MAX_EPOCH_MICROS // to_micros(duration))
    return F.timestamp_micros(
        F.when(underflows, -_MAX_EPOCH_MICROS).otherwise(index * to_micros(duration))
    )


def hour_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return period_start(period_number(ts, HOUR), HOUR)


def hour_of_day(ts: Column | str) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return F.pmod(period_number(ts, HOUR), F.lit(24)).cast("int")


def weekday(ts: Column | str) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.pmod(period_number(ts, DAY) + _EPOCH_WEEKDAY, F.lit(7)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(period_number(ts, DAY).cast("int"))


def week_start(ts: Column | str) -> Column:
    """Return the date of the Monday that starts the timestamp's week."""
    return F.date_sub(utc_date(ts), weekday(ts))


def hour_of_week(ts: Column | str) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167."""
    return F.pmod(period_number(ts, HOUR) + _EPOCH_WEEKDAY * 24, F.lit(7 * 24)).cast(
        "int"
    )


def local_hour_of_week(ts: Column | str, time_zone: str) -> Column:
    """Return the ``hour_of_week`` in the given time zone.

    To avoid overflow, timestamps near either end of the supported range are first shifted toward the epoch by
    400 years, one full Gregorian calendar cycle.
    """
    micros = F.unix_micros(ts)
    cycle = to_micros(146_097 * DAY)
    offset = (
        F.when(micros > _MAX_EPOCH_MICROS - cycle, -cycle)
        .when(micros < cycle - _MAX_EPOCH_MICROS, cycle)
        .otherwise(0)
    )
    return hour_of_week(
        F.from_utc_timestamp(F.timestamp_micros(micros + offset), time_zone)
    )
