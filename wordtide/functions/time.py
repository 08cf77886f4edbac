"""Time expressions independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_millis(col: Column | str) -> Column:
    """Milliseconds since 1970-01-01 00:00 UTC."""
    return F.unix_millis(_c(col))


def window_floor(col: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned window of ``seconds`` that holds the time (half-open windows)."""
    size = seconds * 1_000_000
    micros = F.unix_micros(_c(col))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))


def utc_day(col: Column | str) -> Column:
    """UTC calendar date of a time."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(col)) / F.lit(86400)).cast("int"))
