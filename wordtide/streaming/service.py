"""The counting service: three streaming queries over one input topic, and their views.

* totals: ``update`` mode; the live view reads the aggregation's state store,
  which always holds every word's current total;
* windows: ``update`` mode with a one-day watermark; each micro-batch's
  changed windows are written to a log folder keyed by batch id (a replayed
  batch overwrites its own folder, so the log is exactly-once) and the view
  keeps each window's latest row;
* sessions: ``append`` mode with a one-day watermark; closed sessions go to a
  file sink, open ones are read from the state store, so the view shows both.

Every query has its own checkpoint under the service folder; restarting the
service with the same folder resumes where it stopped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.operators.counts import RETENTION, SESSION_GAP_SECONDS, WINDOW_SECONDS
from wordtide.session import prepare
from wordtide.sources.topic import read_records_stream
from wordtide.streaming.words import word_stream

# How often the service commits its progress when it runs continuously.
COMMIT_INTERVAL = "10 seconds"


def latest_by_batch(log: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's row from the highest batch of an update log."""
    pick = F.max_by(F.struct(*[c for c in log.columns if c not in keys and c != "batch_id"]), "batch_id")
    return log.groupBy(*keys).agg(pick.alias("_r")).select(*keys, "_r.*")


@dataclass
class CountingService:
    """Runs the three counting streams over ``source`` with state kept in ``folder``."""

    spark: SparkSession
    source: str
    folder: str
    retention: str = RETENTION
    files_per_trigger: int | None = None
    interval: str = COMMIT_INTERVAL
    source_format: str = "parquet"     # or "kafka", with ``source`` as the topic
    options: dict[str, str] | None = None
    queries: dict[str, StreamingQuery] = field(default_factory=dict)

    def _words(self) -> DataFrame:
        prepare(self.spark)
        records = read_records_stream(self.spark, self.source, source_format=self.source_format,
                                      files_per_trigger=self.files_per_trigger, options=self.options)
        return word_stream(records)

    def _checkpoint(self, name: str) -> str:
        return f"{self.folder}/checkpoints/{name}"

    def _trigger(self, writer, available_now: bool):
        return writer.trigger(availableNow=True) if available_now else \
            writer.trigger(processingTime=self.interval)

    def start_totals(self, available_now: bool = True) -> StreamingQuery:
        counts = self._words().groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
        writer = (counts.writeStream.format("noop").outputMode("update")
                  .option("checkpointLocation", self._checkpoint("totals")))
        self.queries["totals"] = self._trigger(writer, available_now).start()
        return self.queries["totals"]

    def start_windows(self, available_now: bool = True) -> StreamingQuery:
        words = self._words().withWatermark("ts", self.retention)
        counts = (words.groupBy("word", F.window("ts", f"{WINDOW_SECONDS} seconds").alias("w"))
                  .agg(F.count(F.lit(1)).alias("cnt"))
                  .select("word", F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), "cnt"))
        log = f"{self.folder}/tables/windows_log"

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")

        writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
                  .option("checkpointLocation", self._checkpoint("windows")))
        self.queries["windows"] = self._trigger(writer, available_now).start()
        return self.queries["windows"]

    def start_sessions(self, available_now: bool = True) -> StreamingQuery:
        words = self._words().withWatermark("ts", self.retention)
        sessions = (words.groupBy("word", F.session_window("ts", f"{SESSION_GAP_SECONDS} seconds"))
                    .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                         F.count(F.lit(1)).alias("cnt"))
                    .select("word", "session_start", "session_end", "cnt"))
        writer = (sessions.writeStream.outputMode("append").format("parquet")
                  .option("path", f"{self.folder}/tables/sessions_closed")
                  .option("checkpointLocation", self._checkpoint("sessions")))
        self.queries["sessions"] = self._trigger(writer, available_now).start()
        return self.queries["sessions"]

    def start(self, kinds: tuple[str, ...] = ("totals", "windows", "sessions"),
              available_now: bool = True) -> CountingService:
        starters = {"totals": self.start_totals, "windows": self.start_windows,
                    "sessions": self.start_sessions}
        for kind in kinds:
            starters[kind](available_now)
        return self

    def await_all(self) -> CountingService:
        for q in self.queries.values():
            q.awaitTermination()
        return self

    def stop(self) -> None:
        for q in self.queries.values():
            if q.isActive:
                q.stop()

    # Views: batch DataFrames over the live state, readable while the queries run.

    def totals_view(self) -> DataFrame:
        state = self.spark.read.format("statestore").load(self._checkpoint("totals"))
        return state.select(F.col("key.word").alias("word"), F.col("value.count").alias("cnt"))

    def windows_view(self) -> DataFrame:
        log = self.spark.read.parquet(f"{self.folder}/tables/windows_log")
        return latest_by_batch(log, ["word", "window_start"]) \
            .select("word", "window_start", "window_end", "cnt")

    def sessions_view(self) -> DataFrame:
        cols = ["word", "session_start", "session_end", "cnt"]
        state = self.spark.read.format("statestore").load(self._checkpoint("sessions"))
        open_sessions = state.select(F.col("key.word").alias("word"),
                                     F.col("value.min").alias("session_start"),
                                     F.col("value.max").alias("session_end"),
                                     F.col("value.count").alias("cnt"))
        closed = self.spark.read.schema("word string, session_start timestamp, session_end timestamp, cnt long") \
            .parquet(f"{self.folder}/tables/sessions_closed")
        return closed.select(*cols).unionByName(open_sessions.select(*cols))

    def register_views(self, prefix: str = "") -> None:
        """Register the three views as temporary views named totals, windows and sessions."""
        self.totals_view().createOrReplaceTempView(f"{prefix}totals")
        self.windows_view().createOrReplaceTempView(f"{prefix}windows")
        self.sessions_view().createOrReplaceTempView(f"{prefix}sessions")
