"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def parse_instant(value: str | datetime) -> datetime:
    """An aware UTC datetime from ISO-8601 text or a datetime."""
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    return datetime.fromisoformat(value.replace("Z", "+00:00")).astimezone(timezone.utc)


def instant_lit(value: str | datetime) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    dt = parse_instant(value)
    micros = int(dt.timestamp()) * 1_000_000 + dt.microsecond
    return F.timestamp_micros(F.lit(micros))


_DURATION = re.compile(r"^\s*(\d+)\s*([dhms])\s*$")
_UNIT_SECONDS = {"d": 86400, "h": 3600, "m": 60, "s": 1}


def duration_seconds(text: str) -> int:
    """Seconds in a duration such as ``48h``, ``30m`` or ``7d``."""
    m = _DURATION.match(text)
    if not m:
        raise ValueError(f"not a duration: {text!r}")
    return int(m.group(1)) * _UNIT_SECONDS[m.group(2)]


def duration_seconds_col(col: Column) -> Column:
    """Per-row duration text (``<n>h``, ``<n>m``, ``<n>d``, ``<n>s``) to seconds; null if malformed."""
    n = F.regexp_extract(col, r"^\s*(\d+)\s*[dhms]\s*$", 1)
    unit = F.regexp_extract(col, r"^\s*\d+\s*([dhms])\s*$", 1)
    mult = (
        F.when(unit == "d", 86400).when(unit == "h", 3600).when(unit == "m", 60).when(unit == "s", 1)
    )
    return F.when(n != "", n.cast("long") * mult)
