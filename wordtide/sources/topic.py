"""Declared schemas and readers of the service's tables.

Every reader declares its schema; nothing is inferred.  A topic table holds
records in Kafka's source layout, so the same operators work on a Kafka stream
(``format='kafka'``) and on Parquet snapshots of the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Kafka's record layout, as the Kafka source of Structured Streaming exposes it.
RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]))),
])

# The word-total store's changelog is a topic with the same layout.
CHANGELOG_SCHEMA = RECORD_SCHEMA

# A record is identified by its position in the log.
RECORD_ID = ["topic", "partition", "offset"]

OFFSETS_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("commit_time", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])

WATCH_SCHEMA = T.StructType([
    T.StructField("watch_id", T.LongType()),
    T.StructField("word", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("threshold", T.LongType()),
    T.StructField("range_from", T.TimestampType()),
    T.StructField("range_to", T.TimestampType()),
    T.StructField("requested_at", T.TimestampType()),
])


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a topic snapshot with the declared record schema."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def read_records_stream(spark: SparkSession, path: str, *, source_format: str = "parquet",
                        files_per_trigger: int | None = None,
                        options: dict[str, str] | None = None) -> DataFrame:
    """Streaming read of the input topic from its earliest record.

    ``source_format='parquet'`` follows a folder of topic snapshots, oldest file
    first; ``source_format='kafka'`` subscribes to a topic, with ``path`` as the
    topic name and ``options`` holding ``kafka.bootstrap.servers``.
    """
    if source_format == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("subscribe", path)
                  .option("startingOffsets", "earliest")
                  .option("includeHeaders", "true"))
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        return reader.load().select([f.name for f in RECORD_SCHEMA.fields])
    reader = spark.readStream.schema(RECORD_SCHEMA).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.parquet(as_glob(path))


def as_glob(path: str) -> str:
    """``path`` as a glob that matches only itself.

    The file source treats a plain path as the base folder of a partitioned
    table, which fails for a single file; a glob is listed instead, so one
    snapshot file and a folder of snapshot files are followed alike.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_changelog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CHANGELOG_SCHEMA).parquet(path)


def read_offsets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(OFFSETS_SCHEMA).parquet(path)


def read_watch_words(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(WATCH_SCHEMA).parquet(path)
