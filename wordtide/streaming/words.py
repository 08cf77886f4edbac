"""Streaming ingest: from topic records to the word stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.text import decode_utf8, lower_line
from wordtide.operators.records import bad_reason, usable
from wordtide.operators.tokens import add_tokens, explode_tokens
from wordtide.sources.topic import RECORD_ID


def distinct_stream(records: DataFrame) -> DataFrame:
    """Each record once: later rows with a seen (topic, partition, offset) are dropped.

    The seen ids live in the query's state store and survive restarts through
    its checkpoint; with the RocksDB provider the state may exceed memory.
    """
    return records.dropDuplicates(RECORD_ID)


def kept_stream(records: DataFrame) -> DataFrame:
    """Distinct usable records (a value and a timestamp)."""
    return distinct_stream(records.where(usable()))


def bad_stream(records: DataFrame) -> DataFrame:
    """Distinct records the counter skips, with the reason, as they arrive."""
    bad = records.where(~usable())
    return (distinct_stream(bad)
            .select("partition", "offset", "key", "value", "timestamp", bad_reason().alias("reason")))


def line_stream(records: DataFrame, *columns: str) -> DataFrame:
    kept = kept_stream(records)
    lines = kept.select(*RECORD_ID, *columns, F.col("timestamp").alias("ts"),
                        lower_line(decode_utf8("value")).alias("line"))
    return add_tokens(lines).drop("line")


def word_stream(records: DataFrame) -> DataFrame:
    """(word, ts) for every token occurrence of every kept record."""
    return explode_tokens(line_stream(records), ["ts"]).select("word", "ts")


def token_stream(records: DataFrame) -> DataFrame:
    """The tokenized record stream: partition, offset, position, word, ts."""
    return explode_tokens(line_stream(records), ["partition", "offset", "ts"], with_position=True) \
        .select("partition", "offset", "position", "word", "ts")
