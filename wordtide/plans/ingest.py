"""Ingest jobs: reading, validating and decoding the input topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.text import format_time
from wordtide.operators import records as rec
from wordtide.operators import tokens as tok
from wordtide.plans.base import records
from wordtide.session import new_folder


def read_line_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the input topic once, with the declared schema (headers left out)."""
    return rec.distinct_records(records(spark, root), "key", "value", "timestamp", "timestampType") \
        .select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def decode_records(spark: SparkSession, root: str) -> DataFrame:
    """Usable records as text lines: partition, offset, key, value, ts."""
    return rec.decode_records(records(spark, root))


def dropped_records(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct records skipped by the counter, by reason."""
    return rec.dropped_record_counts(records(spark, root))


def quarantine_bad_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Records the counter cannot use, with the reason, written to a quarantine table.

    ``out`` defaults to a fresh folder under the shared checkpoint root; the
    returned DataFrame reads the written table back.
    """
    out = out or new_folder(spark, "quarantine")
    rec.quarantine_records(records(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def record_validation_summary(spark: SparkSession, root: str) -> DataFrame:
    return rec.validation_summary(records(spark, root))


def producer_retry_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return rec.producer_retry_duplicates(records(spark, root))


def late_record_profile(spark: SparkSession, root: str) -> DataFrame:
    return rec.late_record_profile(records(spark, root))


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    return rec.offset_gaps(records(spark, root))


# Default replay point of ``offsets_for_time``.
REPLAY_FROM = "2026-04-13 00:00:00"


def offsets_for_time(spark: SparkSession, root: str, at: str = REPLAY_FROM) -> DataFrame:
    return rec.offsets_for_time(records(spark, root), at)


def normalize_lines(spark: SparkSession, root: str) -> DataFrame:
    return tok.normalize_lines(records(spark, root))


def split_lines(spark: SparkSession, root: str) -> DataFrame:
    return tok.split_lines(records(spark, root), keep_empty=True)


def split_lines_no_empty(spark: SparkSession, root: str) -> DataFrame:
    return tok.split_lines(records(spark, root), keep_empty=False)


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    return tok.tokenize(records(spark, root))


def format_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Record times as the readers print them (UTC, to the second)."""
    kept = rec.kept_records(records(spark, root))
    return kept.select("partition", "offset", F.col("timestamp").alias("ts"),
                       format_time("timestamp").alias("ts_text"))


# Reference SQL (DuckDB dialect, tables as views named after them): holes
# between consecutive distinct stored offsets of each partition.
OFFSET_GAPS_SQL = """
WITH ids AS (SELECT DISTINCT topic, "partition", "offset" FROM line_records),
pairs AS (
  SELECT "partition", lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS a, "offset" AS b
  FROM ids)
SELECT "partition", a + 1 AS gap_start, b - 1 AS gap_end, b - a - 1 AS missing
FROM pairs WHERE b > a + 1
"""

# Reference SQL: messages written more than once by a producer.
PRODUCER_RETRY_DUPLICATES_SQL = """
SELECT "partition", min("offset") AS first_offset, key, "timestamp", count(*) AS copies,
       CAST(octet_length(value) AS BIGINT) AS value_bytes
FROM (SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM line_records)
GROUP BY topic, "partition", key, value, "timestamp"
HAVING count(*) > 1
"""
