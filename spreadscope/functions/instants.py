"""UTC instants as Spark literals.

A naive ``datetime`` passed to ``F.lit`` is read in the Python process's
local zone, which differs between machines.  Instants here are always
treated as UTC and handed to Spark as epoch microseconds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc(ts: dt.datetime | str) -> dt.datetime:
    """An aware UTC datetime; naive input and ISO strings are taken as UTC."""
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        return ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc)


def epoch_micros(ts: dt.datetime | str) -> int:
    delta = utc(ts) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return delta // dt.timedelta(microseconds=1)


def instant(ts: dt.datetime | str) -> Column:
    """A timestamp literal for the UTC instant ``ts``."""
    return F.timestamp_micros(F.lit(epoch_micros(ts)))
