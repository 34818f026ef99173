"""Time expressions: epoch seconds to wall-clock time, window bounds, parsing.

All results are ``TIMESTAMP_NTZ`` built from the epoch by arithmetic, so they do
not depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwheel.config import MAX_CALENDAR_EPOCH, MIN_CALENDAR_EPOCH

_EPOCH_TEXT = "1970-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_calendar_epoch(epoch: Column | str) -> Column:
    """True when the epoch seconds name a time between years 1 and 9999."""
    e = _col(epoch)
    return e.between(MIN_CALENDAR_EPOCH, MAX_CALENDAR_EPOCH)


def epoch_to_time(epoch: Column | str, tz: str = "UTC") -> Column:
    """Epoch seconds to the wall clock in ``tz`` as ``TIMESTAMP_NTZ``.

    Values outside the calendar range give null instead of an overflow error.
    """
    e = _col(epoch)
    epoch_start = F.lit(_EPOCH_TEXT).cast("timestamp_ntz")
    utc = F.when(is_calendar_epoch(e), F.timestamp_add("SECOND", e, epoch_start))
    if tz == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def date_and_hour(time: Column | str) -> tuple[Column, Column]:
    """Day and hour (0-23) of a wall-clock time."""
    t = _col(time)
    return F.to_date(t), F.hour(t).cast("int")


def coerce_timestamp(value: Column | str) -> Column:
    """Parse a timestamp leniently: values that do not parse become null."""
    return _col(value).try_cast("timestamp_ntz")


def window_epoch_bounds(start: _dt.date, end: _dt.date, tz: str = "UTC") -> tuple[int, int]:
    """First and last epoch second whose wall-clock date in ``tz`` lies in start..end.

    Filtering on these raw-column bounds lets the Parquet scan skip row groups,
    which a filter on the derived date cannot do.
    """
    zone = ZoneInfo(tz)
    lo = _dt.datetime.combine(start, _dt.time(), zone).timestamp()
    hi = _dt.datetime.combine(end + _dt.timedelta(days=1), _dt.time(), zone).timestamp() - 1
    return int(lo), int(hi)
