"""Calendar expressions in UTC, whatever the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """The UTC calendar day of a timestamp (from epoch microseconds, so no zone applies)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_week_start(ts) -> Column:
    """The Monday (UTC) starting the week of a timestamp."""
    day = utc_day(ts)
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))


def instant(value) -> Column:
    """A timestamp literal for an instant; naive datetimes and strings are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int((value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
                 / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))
