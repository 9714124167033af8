"""Time column functions: epoch milliseconds to wall-clock seconds, and calendar parts.

Play times arrive as epoch milliseconds. The warehouse keeps whole seconds, rounded half to
even (``...500`` ms goes to the even second), as wall-clock time without a zone. Every
calendar column is taken from the rounded value, so rounding may move a play into the next
day, month or year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_ms_to_seconds(ms: Column) -> Column:
    """Epoch milliseconds rounded half-to-even to whole epoch seconds (exact decimal maths)."""
    return F.bround(ms.cast("decimal(20,0)") / F.lit(1000), 0).cast("long")


def epoch_seconds_to_utc(seconds: Column) -> Column:
    """Epoch seconds as UTC wall-clock time without a zone, independent of the session zone."""
    return F.timestamp_add("SECOND", seconds, _epoch_ntz())


def epoch_ms_to_timestamp(ms: Column, zone: str = "UTC") -> Column:
    """Epoch milliseconds to a whole-second ``timestamp_ntz`` wall time in ``zone``."""
    utc = epoch_seconds_to_utc(epoch_ms_to_seconds(ms))
    if zone == "UTC":
        return utc
    return to_zone(utc, zone)


def to_zone(utc_wall: Column, zone: str) -> Column:
    """Turn a UTC wall time into the wall time of ``zone`` (DST repeats collapse to one value)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def format_timestamp(ts: Column) -> Column:
    """Timestamp as text to the second, ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def iso_week(ts: Column) -> Column:
    """ISO-8601 week number, 1-53 (weeks start on Monday, week 1 holds the first Thursday)."""
    return F.weekofyear(ts)


def is_weekday(ts: Column) -> Column:
    """True Monday to Friday, false on Saturday and Sunday."""
    return F.weekday(ts) < F.lit(5)


def calendar_columns(ts: Column, int_type: str = "int") -> dict[str, Column]:
    """Hour, day of month, ISO week, month, calendar year and weekday flag of ``ts``."""
    return {
        "hour": F.hour(ts).cast(int_type),
        "day": F.dayofmonth(ts).cast(int_type),
        "week": iso_week(ts).cast(int_type),
        "month": F.month(ts).cast(int_type),
        "year": F.year(ts).cast(int_type),
        "weekday": is_weekday(ts),
    }
