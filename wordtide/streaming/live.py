"""The counting service as one stream, with tables that are readable at any moment.

Each micro-batch is read, ordered and split once and goes to all counts in one
step.  The names ``global_temp.totals``, ``windows`` and ``sessions`` always lead
to the newest of these steps, for every session of the application: empty before
the first one, and as they were left after a restart.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordtide.session import prepare
from wordtide.sources.topic import read_records_stream
from wordtide.store.counts import RETENTION_MS, StoredCounts

# How often the service counts what has arrived when it runs continuously.
COMMIT_INTERVAL = "10 seconds"
# The named tables and their columns, taken from the view that a commit replaces.
LIVE_TABLES = {
    "totals": "SELECT word, cnt FROM global_temp.{name} WHERE kind = 'total'",
    "windows": "SELECT word, start AS window_start, `end` AS window_end, cnt FROM global_temp.{name} WHERE kind = 'window'",
    "sessions": "SELECT word, start AS session_start, `end` AS session_end, cnt FROM global_temp.{name} WHERE kind = 'session'",
}


@dataclass
class WordCountService:
    """Counts the records of ``source`` into a store in ``folder`` and keeps its tables' names current.

    Within a topic partition records must arrive in offset order, as a topic delivers them.
    """

    spark: SparkSession
    source: str
    folder: str
    retention_ms: int | None = RETENTION_MS
    files_per_trigger: int | None = None
    source_format: str = "parquet"     # or "kafka", with ``source`` as the topic
    options: dict[str, str] | None = None
    prefix: str = ""                   # of the tables' names
    query: StreamingQuery | None = None
    counts: StoredCounts = field(init=False)

    def __post_init__(self) -> None:
        self.counts = StoredCounts(prepare(self.spark), f"{self.folder}/store", self.retention_ms)
        self.refresh()
        for table, select in LIVE_TABLES.items():
            self.spark.sql(f"CREATE OR REPLACE GLOBAL TEMPORARY VIEW {self.prefix}{table} AS "
                           + select.format(name=f"{self.prefix}counts"))

    def refresh(self) -> None:
        """Lead the tables' names to the newest counts; all three change together."""
        self.counts.everything().createOrReplaceGlobalTempView(f"{self.prefix}counts")

    def _count(self, batch: DataFrame, batch_id: int) -> None:
        prepare(batch.sparkSession)
        self.counts.add_records(batch, batch_id)
        self.counts.tidy()
        self.refresh()

    def start(self, available_now: bool = True, interval: str = COMMIT_INTERVAL) -> WordCountService:
        """Count what is there and stop, or go on for ever, once every ``interval``."""
        records = read_records_stream(self.spark, self.source, source_format=self.source_format,
                                      files_per_trigger=self.files_per_trigger, options=self.options)
        writer = records.writeStream.foreachBatch(self._count).option("checkpointLocation", f"{self.folder}/checkpoint")
        self.query = (writer.trigger(availableNow=True) if available_now else
                      writer.trigger(processingTime=interval)).start()
        return self

    def await_all(self) -> WordCountService:
        self.query.awaitTermination()
        return self

    def stop(self) -> None:
        if self.query is not None and self.query.isActive:
            self.query.stop()

    # The newest counts, as batch tables.

    def totals_view(self) -> DataFrame:
        return self.counts.totals()

    def windows_view(self) -> DataFrame:
        return self.counts.windows()

    def sessions_view(self) -> DataFrame:
        return self.counts.sessions()
