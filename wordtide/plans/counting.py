"""Batch counting jobs: totals, windows, sessions and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.text import clean_request_word, decode_utf8
from wordtide.operators import counts as cnt
from wordtide.operators import readers as rd
from wordtide.operators import records as rec
from wordtide.operators import tokens as tok
from wordtide.operators.slots import topic_sessions, topic_slots
from wordtide.operators.watching import alert_line, first_alerts
from wordtide.plans.base import records, watch
from wordtide.session import new_folder, stored

# Inactivity gaps compared when choosing one, in seconds.
SESSION_GAPS = (10, 20, 60)


def _words(spark: SparkSession, root: str) -> DataFrame:
    return tok.words(records(spark, root))


def word_totals(spark: SparkSession, root: str) -> DataFrame:
    return cnt.running_count(_words(spark, root))


def word_window_counts(spark: SparkSession, root: str) -> DataFrame:
    return cnt.tumbling_count(_words(spark, root))


def hourly_word_counts(spark: SparkSession, root: str) -> DataFrame:
    return cnt.tumbling_count(_words(spark, root), seconds=3600)


def word_session_counts(spark: SparkSession, root: str) -> DataFrame:
    return topic_sessions(records(spark, root))


def latest_sessions(spark: SparkSession, root: str) -> DataFrame:
    return rd.latest_sessions(word_session_counts(spark, root))


def total_alerts(spark: SparkSession, root: str) -> DataFrame:
    return rd.above(word_totals(spark, root))


def window_alerts(spark: SparkSession, root: str) -> DataFrame:
    return rd.above(word_window_counts(spark, root))


def session_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Words whose latest session is above the threshold (the minimum end-to-end slice)."""
    return rd.above(latest_sessions(spark, root))


def session_alert_history(spark: SparkSession, root: str) -> DataFrame:
    return rd.session_alert_history(word_session_counts(spark, root))


def _reported(rows: DataFrame, order: list[str], report_path: str | None) -> DataFrame:
    """Write the report lines as text, in order, and return the rows.

    Without a path the lines go to a fresh folder under the shared root.
    """
    rows = stored(rows, "reported")
    rd.write_report(rows, report_path or new_folder(rows.sparkSession, "report"), order)
    return rows


def all_sessions(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """Every session with its report line and alert flag; report lines go to a text sink."""
    sessions = stored(word_session_counts(spark, root), "sessions")
    # The lines are made after sorting: they are longer than the sessions.
    rd.write_report(rd.with_session_report(sessions.orderBy("word", "session_start")),
                    report_path or new_folder(spark, "report"))
    return rd.with_session_report(sessions)


def session_gap_sensitivity(spark: SparkSession, root: str, gaps: tuple[int, ...] = SESSION_GAPS) -> DataFrame:
    """How sessions and their alerts change with the inactivity gap, one row per gap.

    Sessions of the shortest gap are built once; longer gaps only chain them further.
    """
    shortest = topic_slots(records(spark, root), seconds=min(gaps)).drop("slot")
    every = shortest.withColumn("gap_seconds", F.explode(F.array(*[F.lit(g) for g in gaps])))
    sessions = cnt.merge_intervals(every, ["gap_seconds", "word"], ["cnt"], gap_seconds=F.col("gap_seconds"))
    length = F.unix_millis("session_end") - F.unix_millis("session_start")
    words = sessions.groupBy("gap_seconds", "word").agg(
        F.count("*").alias("sessions"), F.count_if(F.col("cnt") == 1).alias("single"),
        F.max("cnt").alias("max_cnt"), F.max(length).alias("longest_ms"),
        F.max_by("cnt", "session_start").alias("latest"))
    found = words.groupBy("gap_seconds").agg(
        F.sum("sessions").alias("sessions"), F.sum("single").alias("single_sessions"),
        F.max("max_cnt").alias("max_cnt"), F.max("longest_ms").alias("longest_ms"),
        F.count_if(rd.alert(F.col("latest"))).alias("alert_words"))
    return (spark.createDataFrame([(g,) for g in gaps], "gap_seconds int").join(found, "gap_seconds", "left")
            .fillna(0, ["sessions", "single_sessions", "alert_words"]))


def session_alert_sources(spark: SparkSession, root: str) -> DataFrame:
    """The sources whose lines pushed a word's latest session above the threshold.

    Alerts are few, so they are found first; only occurrences within them are counted.
    """
    alerts = stored(session_alerts(spark, root).drop("cnt"), "session-alerts")
    return (tok.tokenize(records(spark, root), "key").join(alerts, "word")
            .where(F.col("ts").between(F.col("session_start"), F.col("session_end")))
            .groupBy("word", "key", "session_start", "ts", "partition", "offset").agg(F.count("*").alias("cnt"))
            .groupBy("word", decode_utf8("key").alias("source"), "session_start")
            .agg(F.count("*").alias("records"), F.sum("cnt").alias("cnt")))


def _source_tokens(spark: SparkSession, root: str) -> DataFrame:
    lt = tok.line_tokens(records(spark, root), "key")
    return lt.select(decode_utf8("key").alias("source"), "ts",
                     F.size("tokens").cast("long").alias("n_tokens"), "tokens")


def source_word_totals(spark: SparkSession, root: str) -> DataFrame:
    st = _source_tokens(spark, root)
    return cnt.running_count(tok.explode_tokens(st, ["source"]),
                             ["source", "word"])


def source_window_counts(spark: SparkSession, root: str) -> DataFrame:
    st = _source_tokens(spark, root)
    return cnt.tumbling_sums(st, "source", {"records": F.lit(1), "tokens": F.col("n_tokens")})


def source_session_counts(spark: SparkSession, root: str) -> DataFrame:
    st = _source_tokens(spark, root)
    return cnt.sessionize(st, "source", {"records": F.lit(1), "tokens": F.col("n_tokens")}) \
        .select("source", "session_start", "session_end", "records", "tokens")


def retry_free_word_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals with each producer retry counted once (lowest offset kept)."""
    first = rec.first_deliveries(records(spark, root))
    lines = first.select(F.col("timestamp").alias("ts"),
                         F.lower(decode_utf8("value")).alias("line"))
    toks = tok.add_tokens(lines)
    return cnt.running_count(tok.explode_tokens(toks, []))


def total_lookup_monitor(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    requests = rd.requests_of(watch(spark, root), "total")
    totals = cnt.running_count(_words(spark, root))
    out = rd.total_lookup(totals, requests)
    return _reported(out, ["watch_id"], report_path)


def window_range_monitor(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    requests = rd.requests_of(watch(spark, root), "window")
    windows = cnt.tumbling_count(_words(spark, root))
    out = rd.window_range(windows, requests)
    return _reported(out, ["watch_id", "window_start"], report_path)


def _requested_sessions(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """Sessions of the requested words only."""
    return topic_sessions(records(spark, root), requests)


def latest_session_monitor(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    requests = rd.requests_of(watch(spark, root), "session")
    sessions = _requested_sessions(spark, root, requests)
    out = rd.latest_session_lookup(sessions, requests)
    return _reported(out, ["watch_id"], report_path)


def standing_watch_alerts(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """When each standing request's alert first fires, polled every 20 seconds from when it was made.

    Fired alerts are also written as text lines, in the order in which they fire.
    """
    requests = watch(spark, root).where(F.col("kind").isin("total", "window", "session"))
    requests = requests.withColumn("word", clean_request_word("word"))
    alerts = stored(first_alerts(_words(spark, root), requests), "first-alerts")
    lines = alerts.where("first_alert_at IS NOT NULL").withColumn("report", alert_line())
    rd.write_report(lines, report_path or new_folder(spark, "report"), ["first_alert_at", "watch_id"])
    return alerts


def fetch_word_sessions(spark: SparkSession, root: str) -> DataFrame:
    requests = rd.requests_of(watch(spark, root), "session")
    sessions = _requested_sessions(spark, root, requests)
    return rd.fetch_sessions(sessions, requests).orderBy("watch_id", "session_start")
