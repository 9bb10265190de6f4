"""Time parameters: every time-relative rule takes an explicit ``as_of``."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def instant(as_of) -> Column:
    """``as_of`` (a datetime, ISO text or Column) as a timestamp literal in UTC."""
    if isinstance(as_of, Column):
        return as_of.cast("timestamp")
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
        as_of = as_of.isoformat(sep=" ")
    text = str(as_of)
    zoned = re.search(r"(Z|[+-]\d{2}:?\d{2}|[A-Za-z_]+/[A-Za-z_]+)$", text[10:])
    return F.lit(text if zoned else f"{text} UTC").cast("timestamp")


def midnight(as_of) -> Column:
    """The start of the UTC day of ``as_of``."""
    day = 86_400_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(instant(as_of)) / F.lit(day)) * F.lit(day))


def _utc(ts: Column) -> Column:
    """The wall clock in UTC, whatever the session's zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def hours_before(as_of, hours: float) -> Column:
    return instant(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(hours * 3600.0))


def seconds_since(earlier: Column, as_of) -> Column:
    """Whole seconds from ``earlier`` to ``as_of``, rounded half up."""
    micros = F.unix_micros(instant(as_of)) - F.unix_micros(earlier)
    return F.round(micros.cast("decimal(20,0)") / F.lit(1_000_000), 0).cast("bigint")


def to_second(ts: Column) -> Column:
    return F.date_format(_utc(ts), "yyyy-MM-dd HH:mm:ss")


def to_minute(ts: Column) -> Column:
    return F.date_format(_utc(ts), "yyyy-MM-dd HH:mm")


def as_of_text(as_of) -> str:
    """``as_of`` as ``yyyy-MM-dd HH:mm:ss[.ffffff]`` text in UTC."""
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return as_of.isoformat(sep=" ")
    return str(as_of)


def stamp(as_of) -> str:
    """``yyyyMMdd_HHmmss`` of ``as_of`` in UTC, for snapshot folder names."""
    t = dt.datetime.fromisoformat(as_of_text(as_of).replace("Z", "+00:00"))
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc)
    return t.strftime("%Y%m%d_%H%M%S")
