"""The three counts of the service, for batch tables and streams alike.

* running totals: ``groupBy(key)`` with map-side partial aggregation;
* tumbling windows: epoch-aligned, half-open ``[start, start + size)``;
* sessions: events at most ``gap`` apart chained per key, the session ending at
  its last event.

Sessions are computed so that no key, however frequent, lands whole on one
task: events of a key in one slot as long as the gap always belong together, so
a plain aggregate, which also combines them before the shuffle, makes one
interval of them, and a second pass chains the intervals.  A key has at most
(time span / gap) intervals, so the chain stays bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.time import window_floor

WINDOW_SECONDS = 60
SESSION_GAP_SECONDS = 20
RETENTION = "1 day"


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def running_count(words: DataFrame, key: str | Sequence[str] = "word") -> DataFrame:
    """All-time occurrences per key."""
    return words.groupBy(*_keys(key)).agg(F.count(F.lit(1)).alias("cnt"))


def tumbling_count(words: DataFrame, key: str | Sequence[str] = "word", *, seconds: int = WINDOW_SECONDS,
                   ts: str = "ts", watermark: str | None = None) -> DataFrame:
    """Occurrences per key and epoch-aligned window of ``seconds``.

    With ``watermark`` (streams), windows stay open for that much event time.
    """
    keys = _keys(key)
    if watermark:
        words = words.withWatermark(ts, watermark)
    size = f"{seconds} seconds"
    return (words.groupBy(*keys, F.window(ts, size).alias("w"))
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select(*keys, F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "cnt"))


def tumbling_sums(df: DataFrame, key: str | Sequence[str], measures: dict[str, Column], *,
                  seconds: int = WINDOW_SECONDS, ts: str = "ts") -> DataFrame:
    """Sums of ``measures`` per key and window (e.g. records and tokens of a source)."""
    keys = _keys(key)
    start = window_floor(ts, seconds)
    return (df.groupBy(*keys, start.alias("window_start"))
            .agg(*[F.sum(c).cast("long").alias(n) for n, c in measures.items()])
            .select(*keys, "window_start",
                    (F.col("window_start") + F.expr(f"INTERVAL {seconds} SECONDS")).alias("window_end"),
                    *measures.keys()))


def sessionize(df: DataFrame, key: str | Sequence[str], measures: dict[str, Column] | None = None, *,
               ts: str = "ts", gap_seconds: int = SESSION_GAP_SECONDS,
               bucket_seconds: int | None = None) -> DataFrame:
    """Sessions per key: times at most ``gap_seconds`` apart are chained.

    Returns key columns, ``session_start`` (first time), ``session_end`` (last
    time, the gap not added) and the sums of ``measures`` (default: ``cnt``,
    the number of rows).  Events are first combined in slots of ``bucket_seconds``,
    at most (and by default) as long as the gap.
    """
    keys = _keys(key)
    measures = measures or {"cnt": F.lit(1)}
    names = list(measures)
    local = local_sessions(df, keys, measures, ts=ts, gap_seconds=min(gap_seconds, bucket_seconds or gap_seconds))
    return merge_intervals(local, keys, names, gap_seconds=gap_seconds)


def chain_intervals(intervals: DataFrame, keys: Sequence[str], *, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Label time intervals ``[_s, _e]`` of each key with ``_g``, the chain they belong to.

    Intervals ordered by start join the chain while their start is at most
    ``gap_seconds`` after the latest end seen so far.  The work per key is
    bounded by its number of intervals, not by its number of events.
    """
    w = Window.partitionBy(*keys).orderBy("_s", "_e")
    gap_us = gap_seconds * 1_000_000
    reach = F.max(F.unix_micros("_e")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    joins = (F.unix_micros("_s") - reach) <= F.lit(gap_us)
    flagged = intervals.withColumn("_new", F.when(joins, 0).otherwise(1))
    return flagged.withColumn(
        "_g", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))).drop("_new")


def merge_intervals(intervals: DataFrame, keys: Sequence[str], names: Sequence[str], *,
                    gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Merge chained intervals into sessions, summing the measures ``names``."""
    return (chain_intervals(intervals, keys, gap_seconds=gap_seconds)
            .groupBy(*keys, "_g")
            .agg(F.min("_s").alias("session_start"), F.max("_e").alias("session_end"),
                 *[F.sum(n).cast("long").alias(n) for n in names])
            .drop("_g"))


def local_sessions(df: DataFrame, key: str | Sequence[str], measures: dict[str, Column] | None = None, *,
                   ts: str = "ts", gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Events of each key in one slot of ``gap_seconds``, as intervals ``_s``, ``_e`` with summed measures."""
    keys = _keys(key)
    measures = measures or {"cnt": F.lit(1)}
    return (df.where(F.col(ts).isNotNull())
            .groupBy(*keys, window_floor(ts, gap_seconds).alias("_slot"))
            .agg(F.min(ts).alias("_s"), F.max(ts).alias("_e"),
                 *[F.sum(c).alias(n) for n, c in measures.items()])
            .select(*keys, "_s", "_e", *measures.keys()))


def session_count(words: DataFrame, key: str | Sequence[str] = "word", *,
                  gap_seconds: int = SESSION_GAP_SECONDS, ts: str = "ts") -> DataFrame:
    """Occurrences per key and session: word, session_start, session_end, cnt."""
    return sessionize(words, key, ts=ts, gap_seconds=gap_seconds) \
        .select(*_keys(key), "session_start", "session_end", "cnt")
