"""Queries over the counts: lookups, ranges, session history, alerts and report lines.

These re-express the service's interactive readers as distributed queries:
each reads one count table (batch, or a live view of a running stream), joins
it with requests and renders the line a reader prints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.text import clean_request_word, format_time

ALERT_THRESHOLD = 10

# Report lines, as the readers print them (spacing is significant).
TOTAL_REPORT = "Count for Word {cnt}"
WINDOW_REPORT = "Windowed Thread Count of '{word}' @ time {start} is {cnt}"
SESSION_REPORT = "Count of '{word}' @  SessionStartTime : {start} SessionEndTime {end}    {cnt}"


def total_report(cnt: Column) -> Column:
    return F.concat(F.lit("Count for Word "), F.coalesce(cnt.cast("string"), F.lit("null")))


def window_report(word: Column, start: Column, cnt: Column) -> Column:
    return F.concat(F.lit("Windowed Thread Count of '"), word, F.lit("' @ time "),
                    format_time(start), F.lit(" is "), cnt.cast("string"))


def session_report(word: Column, start: Column, end: Column, cnt: Column) -> Column:
    return F.concat(F.lit("Count of '"), word, F.lit("' @  SessionStartTime : "), format_time(start),
                    F.lit(" SessionEndTime "), format_time(end), F.lit("    "), cnt.cast("string"))


def alert(cnt: Column, threshold: Column | None = None) -> Column:
    """A count strictly above the threshold (default 10) fires; a null count never does."""
    limit = F.coalesce(threshold, F.lit(ALERT_THRESHOLD)) if threshold is not None else F.lit(ALERT_THRESHOLD)
    return F.coalesce(cnt > limit, F.lit(False))


def latest_sessions(sessions: DataFrame, key: str = "word") -> DataFrame:
    """Each key's session with the latest start, however old.

    ``max_by`` is an ordinary aggregate, so each map task keeps one candidate
    per key before the shuffle.
    """
    pick = F.max_by(F.struct("session_start", "session_end", "cnt"), "session_start")
    return (sessions.groupBy(key).agg(pick.alias("_s"))
            .select(key, "_s.session_start", "_s.session_end", "_s.cnt"))


def session_alert_history(sessions: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Every session above the threshold, flagged when it is its word's latest."""
    latest = F.max("session_start").over(Window.partitionBy("word"))
    return (sessions.withColumn("_latest", latest)
            .where(F.col("cnt") > threshold)
            .select("word", "session_start", "session_end", "cnt",
                    (F.col("session_start") == F.col("_latest")).alias("is_latest")))


def above(counts: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Rows whose count is strictly above the threshold."""
    return counts.where(F.col("cnt") > threshold)


def requests_of(watch: DataFrame, kind: str) -> DataFrame:
    """Watch requests of one kind, with the requested word trimmed and lower-cased."""
    return (watch.where(F.col("kind") == kind)
            .select("watch_id", clean_request_word("word").alias("word"),
                    "threshold", "range_from", "range_to"))


def requests_by_kind(requests: DataFrame, kind: str) -> DataFrame:
    """Requests (already cleaned by ``requests_of``) of one kind."""
    return requests.where(F.col("kind") == kind).drop("kind")


def all_requests(watch: DataFrame) -> DataFrame:
    """Every watch request with its kind and the requested word trimmed and lower-cased."""
    return watch.select("watch_id", "kind", clean_request_word("word").alias("word"),
                        "threshold", "range_from", "range_to")


def fetch_sessions(sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """All sessions of each requested word (oldest first when listed per request)."""
    return (requests.where(F.col("word").isNotNull()).select("watch_id", "word")
            .join(sessions, "word")
            .select("watch_id", "word", "session_start", "session_end", "cnt"))


def total_lookup(totals: DataFrame, requests: DataFrame) -> DataFrame:
    """The total reader: current total, report line and alert for every request."""
    joined = requests.join(totals, "word", "left")
    return joined.select("watch_id", "word", "cnt",
                         total_report(F.col("cnt")).alias("report"),
                         alert(F.col("cnt"), F.col("threshold")).alias("alert"))


def window_range(windows: DataFrame, requests: DataFrame) -> DataFrame:
    """The window reader: windows whose start lies in the requested range (bounds inclusive)."""
    r = requests.where(F.col("word").isNotNull()).alias("r")
    w = windows.alias("w")
    in_range = ((F.col("r.range_from").isNull() | (F.col("w.window_start") >= F.col("r.range_from")))
                & (F.col("r.range_to").isNull() | (F.col("w.window_start") <= F.col("r.range_to"))))
    joined = r.join(w, (F.col("r.word") == F.col("w.word")) & in_range)
    return joined.select(
        F.col("r.watch_id").alias("watch_id"), F.col("r.word").alias("word"),
        F.col("w.window_start").alias("window_start"), F.col("w.cnt").alias("cnt"),
        window_report(F.col("r.word"), F.col("w.window_start"), F.col("w.cnt")).alias("report"),
        alert(F.col("w.cnt"), F.col("r.threshold")).alias("alert"))


def latest_session_lookup(sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """The session reader: latest session, report line and alert for every request."""
    latest = latest_sessions(sessions)
    joined = requests.where(F.col("word").isNotNull()).join(latest, "word")
    return joined.select(
        "watch_id", "word", "session_start", "session_end", "cnt",
        session_report(F.col("word"), F.col("session_start"), F.col("session_end"),
                       F.col("cnt")).alias("report"),
        alert(F.col("cnt"), F.col("threshold")).alias("alert"))


def with_session_report(sessions: DataFrame) -> DataFrame:
    """Sessions with their report line and alert flag."""
    return sessions.select(
        "word", "session_start", "session_end", "cnt",
        session_report(F.col("word"), F.col("session_start"), F.col("session_end"),
                       F.col("cnt")).alias("report"),
        alert(F.col("cnt")).alias("alert"))


def write_report(df: DataFrame, path: str, order: list[str] | None = None) -> None:
    """Write the ``report`` column as compressed text lines, sorted by ``order`` (a range-partitioned sort)."""
    out = df.select("report", *(order or []))
    if order:
        out = out.orderBy(*order)
    out.select("report").write.text(path, compression="gzip")
