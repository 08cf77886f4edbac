"""Analytics and approximate jobs over the word stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.text import clean_request_word
from wordtide.operators import counts as cnt
from wordtide.operators import readers as rd
from wordtide.operators import records as rec
from wordtide.operators import sketches as sk
from wordtide.operators import tokens as tok
from wordtide.operators import trends as tr
from wordtide.operators.bursts import busiest_spans
from wordtide.operators.slots import topic_sessions
from wordtide.operators.spelling import nearest_words
from wordtide.plans.base import records, watch
from wordtide.session import stored

# Training and scoring periods of the anomaly job, and the forecast day.
TRAIN_FROM = "2026-04-06 00:00:00"
SCORE_FROM = "2026-04-13 00:00:00"
FORECAST_DAY = "2026-04-19 00:00:00"


def _words(spark: SparkSession, root: str) -> DataFrame:
    return tok.words(records(spark, root))


def top_words(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return tr.top_words(cnt.running_count(_words(spark, root)), n)


def top_words_per_window(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return tr.top_words_per_window(cnt.tumbling_count(_words(spark, root)), n)


def session_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    return tr.session_size_histogram(topic_sessions(records(spark, root)))


def vocabulary_growth_daily(spark: SparkSession, root: str) -> DataFrame:
    return tr.vocabulary_growth_daily(_words(spark, root))


def word_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    return tr.word_first_last_seen(_words(spark, root))


def total_alert_crossings(spark: SparkSession, root: str) -> DataFrame:
    return tr.total_alert_crossings(_words(spark, root))


def word_peak_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Each word's busiest 60 seconds, and whether fixed windows miss an alert because they cut them."""
    peaks = busiest_spans(_words(spark, root))
    return peaks.withColumn("missed_alert", rd.alert(F.col("peak_cnt")) & ~rd.alert(F.col("window_cnt")))


def watch_word_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Watch requests that can never alert, since their word never occurs, with the nearest word that does."""
    totals = stored(cnt.running_count(_words(spark, root)), "totals")
    requests = watch(spark, root).select("watch_id", clean_request_word("word").alias("word"))
    unknown = stored(requests.join(totals, "word", "left_anti"), "unknown-words")
    nearest = nearest_words(unknown.where("word IS NOT NULL").select("word").distinct(), totals)
    return unknown.join(nearest, "word", "left").select("watch_id", "word", "suggestion", "distance", "cnt")


def window_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    return tr.window_distinct_words(tok.tokenize(records(spark, root)))


def phrase_counts(spark: SparkSession, root: str) -> DataFrame:
    """Two-word phrases, and how much more often than chance their words meet."""
    return tr.phrase_lift(stored(tr.phrases(tok.split_lines(records(spark, root), keep_empty=False)), "phrases"))


def _window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Window counts for jobs that look at them more than once, so the topic is read only once."""
    return stored(cnt.tumbling_count(_words(spark, root)), "window-counts")


def word_trend_ewma(spark: SparkSession, root: str) -> DataFrame:
    return tr.word_trend_ewma(_window_counts(spark, root))


def window_count_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return tr.window_count_anomalies(_window_counts(spark, root), TRAIN_FROM, SCORE_FROM)


def next_window_forecast(spark: SparkSession, root: str) -> DataFrame:
    return tr.next_window_forecast(_window_counts(spark, root), FORECAST_DAY)


def approx_distinct_words_per_window(spark: SparkSession, root: str) -> DataFrame:
    return sk.approx_distinct_per_window(_words(spark, root))


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    return sk.approx_distinct(_words(spark, root))


def approx_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    return sk.heavy_hitters(_words(spark, root))


def approx_watch_totals(spark: SparkSession, root: str) -> DataFrame:
    requests = rd.requests_of(watch(spark, root), "total")
    return sk.sketch_lookup(requests, sk.count_min_sketch(_words(spark, root)))


def approx_session_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    q = sk.quantiles(topic_sessions(records(spark, root)), "cnt", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])
    return q.select(F.col("_n").alias("sessions"), F.col("_max").cast("long").alias("max_cnt"),
                    "p50", "p90", "p99")


def approx_lateness_quantiles(spark: SparkSession, root: str) -> DataFrame:
    late = rec.lateness(records(spark, root))
    q = sk.quantiles(late, "lateness_ms", [0.5, 0.99], ["p50_ms", "p99_ms"], by=["partition"])
    return q.select("partition", F.col("_n").alias("records"), F.col("_max").cast("long").alias("max_ms"),
                    "p50_ms", "p99_ms")
