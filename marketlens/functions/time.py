"""Time expressions over epoch values and ISO strings. The session time zone is UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN (a missing value in exported floats) becomes NULL."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def epoch_to_timestamp(c, unit: str = "s") -> Column:
    """Timestamp of an epoch value truncated to whole seconds (``unit`` is ``s`` or ``ms``)."""
    c = _col(c)
    if unit == "s":
        return F.timestamp_seconds(F.floor(c))
    if unit == "ms":
        return F.timestamp_seconds(F.floor(c / 1000))
    raise ValueError(f"unknown epoch unit {unit!r}")


def event_time_parts(ts) -> dict[str, Column]:
    """Calendar parts of a UTC timestamp, named as the formatted event tables name them."""
    ts = _col(ts)
    return {
        "action_date": F.to_date(ts),
        "action_year": F.year(ts),
        "action_month": F.month(ts),
        "action_day": F.dayofmonth(ts),
        "action_hour": F.hour(ts),
    }


def parse_iso_timestamp(c, fmt: str = "yyyy-MM-dd'T'HH:mm:ss") -> Column:
    """Timestamp from text such as ``2018-04-04T00:00:00``; NULL when it does not parse."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def calendar_features(ts) -> dict[str, Column]:
    """Weekday (Monday is 0), month and year of a timestamp."""
    ts = _col(ts)
    return {"weekday": F.weekday(ts), "month": F.month(ts), "year": F.year(ts)}
