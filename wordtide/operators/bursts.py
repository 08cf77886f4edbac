"""The busiest span of every key, wherever it starts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.operators.counts import WINDOW_SECONDS

# Spans are sought in stretches of this many, so that a frequent word is spread over many tasks.
SPANS_TOGETHER = 60


def busiest_spans(words: DataFrame, *, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """The span of ``seconds`` with the most occurrences of each word.

    A span starts at an occurrence and is half-open.  Returns ``word``,
    ``peak_start`` (the earliest of equal spans), ``peak_cnt`` and ``window_cnt``,
    the largest count of the word in an epoch-aligned window of the same length.

    Every occurrence counts at its time and asks for the running count one span
    later: the difference is its span's count, after one sort per word and stretch.
    The first occurrences of a stretch also count at the end of the one before.
    """
    span = seconds * 1000
    stretch = span * SPANS_TOGETHER
    times = words.groupBy("word", F.unix_millis("ts").alias("at")).agg(F.count("*").alias("cnt"))
    bucket = F.floor(F.col("at") / stretch)

    def event(bucket, at, counts, start):
        return F.struct(bucket.alias("bucket"), at.alias("at"), counts.alias("counts"),
                        F.when(counts, F.col("cnt")).otherwise(0).alias("cnt"), start.alias("start"))

    at, yes, no = F.col("at"), F.lit(True), F.lit(False)
    spill = F.when(F.pmod(at, F.lit(stretch)) < span, event(bucket - 1, at, yes, F.lit(None).cast("long")))
    events = times.select("word", F.explode(F.array_compact(F.array(
        event(bucket, at, yes, at), event(bucket, at + span, no, at), spill))).alias("e")).select("word", "e.*")

    # At equal times the question comes first: the end of a span lies outside it.
    so_far = F.expr("sum(cnt) OVER (PARTITION BY word, bucket ORDER BY at, counts "
                    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")
    spans = (events.withColumn("so_far", so_far).where("start IS NOT NULL").groupBy("word", "bucket", "start")
             .agg(F.sum("cnt").alias("cnt"), (F.max("so_far") - F.min("so_far")).alias("after")))
    # The earliest start wins among equal counts.
    best = F.max(F.struct((F.col("cnt") + F.col("after")).alias("cnt"), (-F.col("start")).alias("before")))
    return (spans.groupBy("word", "bucket", F.floor(F.col("start") / span).alias("window"))
            .agg(best.alias("best"), F.sum("cnt").alias("cnt"))
            .groupBy("word").agg(F.max("best").alias("best"), F.max("cnt").alias("window_cnt"))
            .select("word", F.timestamp_millis(-F.col("best.before")).alias("peak_start"),
                    F.col("best.cnt").alias("peak_cnt"), "window_cnt"))
