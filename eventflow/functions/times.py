"""Time-of-day rendering that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_of_day(ts: str | Column, zone: str = "UTC") -> Column:
    """``HH:mm:ss`` (24-hour) of an instant in the IANA zone ``zone``."""
    wall_clock = F.convert_timezone(F.current_timezone(), F.lit(zone),
                                    _col(ts).cast("timestamp_ntz"))
    return F.date_format(wall_clock, "HH:mm:ss")
