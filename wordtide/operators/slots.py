"""Word occurrences of a topic, combined in short slots of time and brought together by word.

Totals, windows and sessions all follow from the few rows of these slots.  Rows
move twice, however many counts are built from them: records to the block they
arrived in, then slots by word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.text import decode_utf8, lower_line
from wordtide.functions.time import window_floor
from wordtide.operators.counts import SESSION_GAP_SECONDS, merge_intervals
from wordtide.operators.records import arrivals
from wordtide.operators.tokens import add_tokens, explode_tokens

# Records that one task splits, so that its memory does not grow with the topic.
RECORDS_TOGETHER = 1 << 16
# A smaller topic is spread over all cores, but not in smaller lots than this.
LEAST_TOGETHER = 1 << 13
# Tasks that chain sessions for each task that splits records: they keep slots in memory for several steps at once.
CHAINING_TASKS = 2


def tasks_for(records: DataFrame) -> int:
    """How many tasks share the work on ``records``."""
    found = records.count()
    cores = records.sparkSession.sparkContext.defaultParallelism
    return 1 + max(found // RECORDS_TOGETHER, min(cores - 1, found // LEAST_TOGETHER))


def occurrences(arrived: DataFrame, retention_ms: int | None = None) -> DataFrame:
    """Word occurrences of arrived records: word, ts, lateness_ms, and whether windows and sessions drop them."""
    late = F.col("lateness_ms") > retention_ms if retention_ms is not None else F.lit(False)
    lines = (arrived.where("value IS NOT NULL")
             .select("block", F.col("timestamp").alias("ts"), "lateness_ms", late.alias("is_dropped"),
                     lower_line(decode_utf8("value")).alias("line")))
    return explode_tokens(add_tokens(lines), ["block", "ts", "lateness_ms", "is_dropped"])


def slots(words: DataFrame, tasks: int | None = None, *, seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Occurrences of a word in one slot of ``seconds``: first and last time, number, greatest lateness if dropped.

    Slots as long as the session gap or shorter never cut a session.  Occurrences
    combine within each block first, so that a frequent word sends few rows; all
    slots of a word are then in one task, and counts by word need not move them.
    """
    block = [c for c in ("block",) if c in words.columns]
    here = (words.groupBy(*block, "word", "is_dropped", window_floor("ts", seconds).alias("slot"))
            .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("cnt"),
                 F.max(F.when(F.col("is_dropped"), F.col("lateness_ms"))).alias("lateness_ms"))
            .select("word", "is_dropped", "first", "last", "cnt", "lateness_ms"))
    by_word = here.repartition(tasks, "word") if tasks else here.repartition("word")
    return (by_word.groupBy("word", "is_dropped", window_floor("first", seconds).alias("slot"))
            .agg(F.min("first").alias("_s"), F.max("last").alias("_e"),
                 F.sum("cnt").alias("cnt"), F.max("lateness_ms").alias("lateness_ms")))


def topic_slots(records: DataFrame, *, seconds: int = SESSION_GAP_SECONDS, words: DataFrame | None = None) -> DataFrame:
    """The slots of a whole topic, in which nothing is too late; of the given ``words`` only if there are any."""
    tasks = tasks_for(records)
    found = occurrences(arrivals(records, [], "value", tasks=tasks))
    if words is not None:
        found = found.join(words.select("word").distinct(), "word", "left_semi")
    return slots(found, CHAINING_TASKS * tasks, seconds=seconds).select("word", "slot", "_s", "_e", "cnt")


def topic_sessions(records: DataFrame, words: DataFrame | None = None) -> DataFrame:
    """All sessions of a topic's words: word, session_start, session_end, cnt."""
    return merge_intervals(topic_slots(records, words=words), ["word"], ["cnt"])
