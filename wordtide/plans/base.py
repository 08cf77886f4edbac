"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.session import prepare
from wordtide.sources.topic import (
    read_changelog,
    read_offsets,
    read_records,
    read_watch_words,
    table_path,
)

LINE_RECORDS = "line_records"
COUNT_CHANGELOG = "count_changelog"
CONSUMER_OFFSETS = "consumer_offsets"
WATCH_WORDS = "watch_words"

# The word-count service's consumer group and input topic.
SERVICE_GROUP = "wc-live"
INPUT_TOPIC = "text-lines-in"


def records(spark: SparkSession, root: str) -> DataFrame:
    return read_records(prepare(spark), table_path(root, LINE_RECORDS))


def changelog(spark: SparkSession, root: str) -> DataFrame:
    return read_changelog(prepare(spark), table_path(root, COUNT_CHANGELOG))


def offsets(spark: SparkSession, root: str) -> DataFrame:
    return read_offsets(prepare(spark), table_path(root, CONSUMER_OFFSETS))


def watch(spark: SparkSession, root: str) -> DataFrame:
    return read_watch_words(prepare(spark), table_path(root, WATCH_WORDS))
