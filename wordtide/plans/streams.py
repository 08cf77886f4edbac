"""Streaming jobs over the input topic, run to completion and returned as batch views.

Each job starts its queries with ``availableNow`` (every record present when
it starts, in as many micro-batches as the source allows) and a fresh folder
under the shared checkpoint root, waits for them, and returns the live view.
In production the same queries run with a processing-time trigger and are
never stopped; the views can be read at any moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators import readers as rd
from wordtide.plans.base import LINE_RECORDS
from wordtide.session import new_folder, prepare
from wordtide.sources.topic import table_path
from wordtide.streaming import jobs
from wordtide.streaming.service import CountingService, latest_by_batch


def _service(spark: SparkSession, source: str, folder: str | None, name: str, **kw) -> CountingService:
    return CountingService(prepare(spark), source, folder or new_folder(spark, name), **kw)


def _source(root: str) -> str:
    return table_path(root, LINE_RECORDS)


def word_count_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The service's main job: totals, windows and sessions kept by three streams; returns totals."""
    svc = _service(spark, _source(root), folder, "service").start().await_all()
    return svc.totals_view()


def window_count_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    svc = _service(spark, _source(root), folder, "windows").start(("windows",)).await_all()
    return svc.windows_view()


def session_count_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    svc = _service(spark, _source(root), folder, "sessions").start(("sessions",)).await_all()
    return svc.sessions_view()


def stream_total_alerts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Words alerted once each as their running total passes 10, with their final totals."""
    svc = _service(spark, _source(root), folder, "total-alerts")
    alerts = jobs.total_alerts_stream(spark, svc.source, svc.folder)
    svc.start(("totals",))
    alerts.awaitTermination()
    svc.await_all()
    fired = spark.read.parquet(f"{svc.folder}/tables/total_alerts").select("word").distinct()
    return fired.join(svc.totals_view(), "word").select("word", "cnt")


def stream_window_alerts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    folder = folder or new_folder(spark, "window-alerts")
    jobs.window_alerts_stream(prepare(spark), _source(root), folder).awaitTermination()
    log = jobs._read_or_empty(spark, f"{folder}/tables/window_alerts",
                              "word string, window_start timestamp, window_end timestamp, cnt long, batch_id int")
    return latest_by_batch(log, ["word", "window_start"]).select("word", "window_start", "window_end", "cnt")


def stream_session_alerts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Words whose latest (open or closed) session holds more than 10 occurrences."""
    svc = _service(spark, _source(root), folder, "session-alerts").start(("sessions",)).await_all()
    return rd.above(rd.latest_sessions(svc.sessions_view()))


def stream_dedupe_records(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    folder = folder or new_folder(spark, "dedupe")
    jobs.dedupe_stream(prepare(spark), _source(root), folder).awaitTermination()
    return spark.read.parquet(f"{folder}/tables/records")


def stream_write_words(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    folder = folder or new_folder(spark, "words")
    jobs.words_sink_stream(prepare(spark), _source(root), folder).awaitTermination()
    return spark.read.parquet(f"{folder}/tables/words")


def stream_quarantine_bad_records(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The ingest stream's side output of bad records, while the totals stream counts the rest."""
    svc = _service(spark, _source(root), folder, "quarantine")
    q = jobs.quarantine_stream(spark, svc.source, svc.folder)
    svc.start(("totals",))
    q.awaitTermination()
    svc.await_all()
    return spark.read.parquet(f"{svc.folder}/tables/quarantine")


def stream_source_totals(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    folder = folder or new_folder(spark, "source-totals")
    jobs.source_totals_stream(prepare(spark), _source(root), folder).awaitTermination()
    log = spark.read.parquet(f"{folder}/tables/source_totals")
    return latest_by_batch(log, ["source"]).select("source", "records", "tokens", "last_seen")


def totals_with_restarts(spark: SparkSession, source: str, folder: str | None = None,
                         stop_after_batches: tuple[int, ...] = (1, 2), files_per_trigger: int = 1) -> DataFrame:
    """Count totals over ``source`` with the job stopped and restarted from its checkpoint.

    The stream reads ``files_per_trigger`` files per micro-batch; it is stopped
    after each number of batches in ``stop_after_batches`` and restarted, then
    run to the end.  The result equals one uninterrupted run.
    """
    svc = _service(spark, source, folder, "restart", files_per_trigger=files_per_trigger)
    jobs.run_with_restarts(lambda: svc.start_totals(available_now=True), list(stop_after_batches))
    return svc.totals_view()
