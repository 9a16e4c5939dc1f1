"""Epoch-time helpers. Windows are epoch-aligned and half-open, ``[start, end)``.

Arithmetic on epoch values is independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(c, size: int) -> Column:
    """Start of the epoch-aligned bucket of width ``size`` holding ``c``."""
    c = _col(c)
    return c - F.pmod(c, F.lit(size))


def millis_to_timestamp(c) -> Column:
    """Event-time column from epoch milliseconds (the table's rowtime)."""
    return F.timestamp_millis(_col(c))


def epoch_day(seconds) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(_col(seconds) / 86400).cast("int"))
