"""Event-time column helpers.

Every table stores time as whole seconds since the Unix epoch.  These helpers
turn such columns into Spark instants and UTC calendar fields with integer
arithmetic, so the results never depend on the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Earliest and latest whole second of the years 1 to 9999 (UTC):
# 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

_UNITS = {
    "ms": 0.001, "millisecond": 0.001, "milliseconds": 0.001,
    "s": 1, "sec": 1, "second": 1, "seconds": 1,
    "min": 60, "minute": 60, "minutes": 60,
    "h": 3600, "hour": 3600, "hours": 3600,
    "d": 86400, "day": 86400, "days": 86400,
}


def seconds(duration: int | float | str) -> float:
    """Length of a duration such as ``'5 minutes'`` or ``300`` in seconds."""
    if isinstance(duration, (int, float)):
        return duration
    m = re.fullmatch(r"\s*(\d+(?:\.\d+)?)\s*([a-zA-Z]+)\s*", duration)
    if not m or m.group(2).lower() not in _UNITS:
        raise ValueError(f"unrecognised duration: {duration!r}")
    v = float(m.group(1)) * _UNITS[m.group(2).lower()]
    return int(v) if float(v).is_integer() else v


def whole_seconds(duration: int | str) -> int:
    v = seconds(duration)
    if not float(v).is_integer():
        raise ValueError(f"duration must be whole seconds: {duration!r}")
    return int(v)


def to_instant(epoch_seconds: Column | str) -> Column:
    """The instant ``epoch_seconds`` after 1970-01-01 00:00:00 UTC."""
    c = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return F.timestamp_seconds(c)


def floor_seconds(epoch_seconds: Column | str, unit: int) -> Column:
    """Epoch seconds rounded down to a multiple of ``unit`` (negatives too)."""
    c = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return c - F.pmod(c, F.lit(unit))


def hour_start(epoch_seconds: Column | str) -> Column:
    """Start of the UTC hour holding the event, as an instant."""
    return F.timestamp_seconds(floor_seconds(epoch_seconds, 3600))


def minute_start(epoch_seconds: Column | str) -> Column:
    return F.timestamp_seconds(floor_seconds(epoch_seconds, 60))


def utc_day(epoch_seconds: Column | str) -> Column:
    """UTC calendar date of the event."""
    c = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return F.date_from_unix_date(
        ((c - F.pmod(c, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("int"))


def utc_text(epoch_seconds: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss.0`` of the instant in UTC (the report layout)."""
    c = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    epoch_ntz = F.try_make_timestamp_ntz(
        F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    local = epoch_ntz + F.make_dt_interval(secs=c.cast("decimal(18,6)"))
    return F.concat(F.date_format(local, "yyyy-MM-dd HH:mm:ss"), F.lit(".0"))
