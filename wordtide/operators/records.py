"""Record-level operators on the input topic: identity, validity, decoding, quality.

A record is one (topic, partition, offset).  Snapshots of the topic may hold the
same record on several rows; those rows are equal in every column, so any one of
them stands for the record.  The counter uses a record only if it has a value
and a timestamp (the producer's "no timestamp" is -1 ms, before 1970).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.text import decode_utf8
from wordtide.sources.topic import RECORD_ID

# Times before this instant mean "no timestamp".
EPOCH = "1970-01-01 00:00:00"

# Offsets are grouped in blocks of this many for per-partition ordered scans, so
# a partition that holds a large share of the topic is spread over many tasks.
OFFSET_BLOCK = 1 << 20

# Why a record cannot be counted.
NULL_VALUE = "null_value"
NO_TIMESTAMP = "no_timestamp"


def has_timestamp(col: str = "timestamp") -> Column:
    return F.col(col) >= F.lit(EPOCH).cast("timestamp")


def usable(value: str = "value", timestamp: str = "timestamp") -> Column:
    """Records the counter can use: a value and a real timestamp."""
    return F.col(value).isNotNull() & has_timestamp(timestamp)


def distinct_records(records: DataFrame, *columns: str) -> DataFrame:
    """One row per record id, carrying only ``columns``.

    Rows of one record are equal in every column, so ``distinct`` over the id
    and the carried columns leaves exactly one row per record.  Unlike a
    de-duplication that picks ``first(value)`` (a sort-based aggregate for
    binary values), it plans as a hash aggregate, which also drops repeated
    rows inside each map task before the shuffle.  Projecting first keeps
    that shuffle narrow.
    """
    keep = [c for c in columns if c not in RECORD_ID]
    return records.select(*RECORD_ID, *keep).distinct()


def kept_records(records: DataFrame, *columns: str) -> DataFrame:
    """Distinct records the counter uses.

    The validity filter runs before de-duplication (copies are equal, so they
    pass or fail together) and is pushed into the Parquet scan.
    """
    need = list(dict.fromkeys(["value", "timestamp", *columns]))
    return distinct_records(records.where(usable()), *need)


def bad_reason() -> Column:
    """'null_value' or 'no_timestamp' for a record the counter cannot use, else null."""
    return (F.when(F.col("value").isNull(), F.lit(NULL_VALUE))
            .when(~has_timestamp(), F.lit(NO_TIMESTAMP)))


def quarantine_records(records: DataFrame) -> DataFrame:
    """Distinct records the counter cannot use, each with the reason."""
    bad = records.where(F.col("value").isNull() | ~has_timestamp())
    return (distinct_records(bad, "key", "value", "timestamp")
            .select("partition", "offset", "key", "value", "timestamp",
                    bad_reason().alias("reason")))


def decode_records(records: DataFrame) -> DataFrame:
    """Kept records as text lines: key and value decoded as UTF-8, ``ts`` the record time."""
    return (kept_records(records, "key")
            .select("partition", "offset",
                    decode_utf8("key").alias("key"),
                    decode_utf8("value").alias("value"),
                    F.col("timestamp").alias("ts")))


def dropped_record_counts(records: DataFrame) -> DataFrame:
    """How many distinct records are skipped, by reason."""
    bad = records.where(F.col("value").isNull() | ~has_timestamp())
    return (distinct_records(bad, "value", "timestamp")
            .groupBy(bad_reason().alias("reason")).agg(F.count(F.lit(1)).alias("records")))


def retry_groups(records: DataFrame) -> DataFrame:
    """Groups of distinct records of one partition with equal key, value and timestamp.

    Keys and values compare as bytes and nulls equal each other (grouping
    treats nulls as one value).  Copies of one record count once.
    """
    distinct = distinct_records(records, "key", "value", "timestamp")
    return (distinct.groupBy("topic", "partition", "key", "value", "timestamp")
            .agg(F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("copies")))


def producer_retry_duplicates(records: DataFrame) -> DataFrame:
    """Messages a producer wrote more than once, at different offsets."""
    return (retry_groups(records).where(F.col("copies") > 1)
            .select("partition", "first_offset", "key", "timestamp", "copies",
                    F.octet_length("value").cast("long").alias("value_bytes")))


def first_deliveries(records: DataFrame, *columns: str) -> DataFrame:
    """Kept records with each producer retry collapsed to its lowest offset.

    Retries are equal in key, value and timestamp, so for counting any member
    of a group stands for the message; the lowest offset is kept for lineage.
    """
    need = list(dict.fromkeys(["key", "value", "timestamp", *columns]))
    kept = records.where(usable()).select(*RECORD_ID, *need)
    content = ["topic", "partition", "key", "value", "timestamp"]
    extra = [c for c in need if c not in content]
    return (kept.groupBy(*content)
            .agg(F.min("offset").alias("offset"), *[F.first(c).alias(c) for c in extra]))


def validation_summary(records: DataFrame) -> DataFrame:
    """Per-partition data-quality counts of the input topic."""
    rows = records.groupBy("partition").agg(F.count(F.lit(1)).alias("rows"))
    distinct = distinct_records(records, "key", "value", "timestamp")
    valid = F.is_valid_utf8("value")
    per_record = distinct.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(F.octet_length("value") == 0).alias("empty_values"),
        F.count_if(F.col("value").isNotNull() & ~valid).alias("invalid_utf8"),
        F.count_if(~has_timestamp()).alias("no_timestamp"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )
    retries = (distinct.groupBy("topic", "partition", "key", "value", "timestamp")
               .agg(F.count(F.lit(1)).alias("n"))
               .groupBy("partition").agg(F.sum(F.col("n") - 1).alias("retries")))
    out = rows.join(per_record, "partition").join(retries, "partition", "left")
    return out.select(
        "partition", "rows", "records",
        (F.col("rows") - F.col("records")).alias("repeated_rows"),
        "null_values", "empty_values", "invalid_utf8", "no_timestamp",
        F.coalesce("retries", F.lit(0)).cast("long").alias("retries"),
        "min_offset", "max_offset")


def _blocked(df: DataFrame) -> DataFrame:
    return df.withColumn("_block", F.floor(F.col("offset") / F.lit(OFFSET_BLOCK)))


def lateness(records: DataFrame) -> DataFrame:
    """Event-time lateness of every distinct timed record, in ms.

    Lateness is the largest timestamp among lower offsets of the same partition
    minus the record's own, floored at 0.  The running maximum is a prefix scan
    over offsets; it runs per offset block (bounded work per task) and adds the
    maximum of all earlier blocks, taken from a small per-block table.
    """
    timed = distinct_records(records.where(has_timestamp()), "timestamp")
    timed = _blocked(timed).withColumn("_ms", F.unix_millis("timestamp"))
    in_block = Window.partitionBy("topic", "partition", "_block").orderBy("offset") \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = timed.withColumn("_prev", F.max("_ms").over(in_block))
    blocks = timed.groupBy("topic", "partition", "_block").agg(F.max("_ms").alias("_bmax"))
    before = Window.partitionBy("topic", "partition").orderBy("_block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select("topic", "partition", "_block",
                          F.max("_bmax").over(before).alias("_carry"))
    joined = local.join(carry, ["topic", "partition", "_block"])
    prev = F.greatest("_prev", "_carry")
    late = F.when(prev.isNull(), F.lit(0)).otherwise(F.greatest(prev - F.col("_ms"), F.lit(0)))
    return joined.select("partition", "offset", "timestamp", late.cast("long").alias("lateness_ms"))


# What is known of a topic partition after reading it: the next offset to read and the latest timestamp.
POSITIONS = "topic string, partition int, next_offset long, latest_ms long"
# Offsets put in order together when records arrive: few beside what a task holds, so that tasks can be even.
ARRIVAL_RUN = 1 << 11
# Tasks that records are dealt to at most.  For more than this, Spark (``spark.shuffle.sort.bypassMergeThreshold``)
# has each reading task hold and sort all it read before it writes, which takes much memory or spills.
MOST_BLOCKS = 200


def unread(positions: list[tuple]) -> Column:
    """Records that ``positions`` does not cover yet; the condition reaches the scan."""
    rest = F.lit(True)
    for topic, partition, next_offset, _ in positions:
        here = (F.col("topic") == topic) & (F.col("partition") == partition)
        rest = rest & (~here | (F.col("offset") >= next_offset))
    return rest


def positions_after(records: DataFrame, positions: list[tuple]) -> list[tuple]:
    """The positions once ``records`` are read too: one row for each partition of the topic."""
    latest = F.max(F.when(has_timestamp(), F.unix_millis("timestamp")))
    read = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"), latest.alias("latest_ms"))
    known = {(topic, partition): (offset, ms) for topic, partition, offset, ms in positions}
    for topic, partition, offset, ms in read.collect():
        before, latest_ms = known.get((topic, partition), (0, None))
        known[topic, partition] = (max(before, offset), max((m for m in (latest_ms, ms) if m is not None), default=None))
    return sorted((*key, *position) for key, position in known.items())


def arrivals(records: DataFrame, positions: list[tuple], *columns: str, tasks: int) -> DataFrame:
    """Distinct timed records not read before, with their lateness as ``lateness`` defines it.

    Records of a partition must arrive in offset order, from one call to the next:
    what lies below its position is a repeated delivery.  One sort by offset
    finds both repeats and lateness, in runs of offsets, so that no partition is one task.
    Each of the ``tasks``, ``MOST_BLOCKS`` at most, gets a ``block`` of like size: the same share
    of every partition, in order, so that records of one time are mostly in one block.
    """
    tasks = min(tasks, MOST_BLOCKS)
    keys = ["topic", "partition", "_run"]
    timed = (records.where(unread(positions) & has_timestamp())
             .select(*RECORD_ID, "timestamp", *columns, F.unix_millis("timestamp").alias("_ms"),
                     F.floor(F.col("offset") / ARRIVAL_RUN).alias("_run")))
    whole = Window.partitionBy("topic", "partition")
    before = whole.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    known = records.sparkSession.createDataFrame(positions, POSITIONS).select("topic", "partition", "latest_ms")
    block = F.floor(F.coalesce(F.sum("_n").over(before), F.lit(0)) * tasks / F.sum("_n").over(whole)).cast("int")
    runs = (timed.groupBy(*keys).agg(F.max("_ms").alias("_most"), F.count("*").alias("_n"))
            .withColumn("_carry", F.max("_most").over(before)).withColumn("block", block)
            .join(F.broadcast(known), ["topic", "partition"], "left")   # one row for each partition
            .select(*keys, "block", F.greatest("_carry", "latest_ms").alias("_carry")))
    order = Window.partitionBy("block", *keys).orderBy("offset")
    earlier = F.max("_ms").over(order.rowsBetween(Window.unboundedPreceding, -1))
    late = F.greatest(F.coalesce(F.greatest("_earlier", "_carry") - F.col("_ms"), F.lit(0)), F.lit(0))
    return (timed.join(F.broadcast(runs), keys).repartitionById(tasks, "block")
            .withColumn("_earlier", earlier).withColumn("_last", F.lag("offset").over(order))
            .where("_last IS NULL OR _last < offset")
            .select(*RECORD_ID, "block", "timestamp", *columns, late.alias("lateness_ms")))


LATENESS_BUCKETS = [
    ("on_time", 0),
    ("under_1m", 60_000),
    ("under_1h", 3_600_000),
    ("under_1d", 86_400_000),
]


def lateness_bucket(col: str = "lateness_ms") -> Column:
    c = F.col(col)
    return (F.when(c == 0, "on_time").when(c < 60_000, "under_1m")
            .when(c < 3_600_000, "under_1h").when(c < 86_400_000, "under_1d")
            .otherwise("over_1d"))


def late_record_profile(records: DataFrame) -> DataFrame:
    """Records and largest lateness per partition and lateness bucket."""
    return (lateness(records)
            .groupBy("partition", lateness_bucket().alias("bucket"))
            .agg(F.count(F.lit(1)).alias("records"), F.max("lateness_ms").alias("max_lateness_ms")))


def offset_gaps(records: DataFrame) -> DataFrame:
    """Holes between consecutive stored offsets of each partition.

    Consecutive pairs inside an offset block come from a per-block ordered
    scan; pairs that straddle blocks come from the small table of block bounds.
    """
    ids = _blocked(records.select(*RECORD_ID).distinct())
    w = Window.partitionBy("topic", "partition", "_block").orderBy("offset")
    inner = ids.select("partition", F.lag("offset").over(w).alias("a"), F.col("offset").alias("b"))
    bounds = ids.groupBy("topic", "partition", "_block").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    wb = Window.partitionBy("topic", "partition").orderBy("_block")
    across = bounds.select("partition", F.lag("hi").over(wb).alias("a"), F.col("lo").alias("b"))
    pairs = inner.unionByName(across).where(F.col("a").isNotNull() & (F.col("b") > F.col("a") + 1))
    return pairs.select("partition",
                        (F.col("a") + 1).alias("gap_start"),
                        (F.col("b") - 1).alias("gap_end"),
                        (F.col("b") - F.col("a") - 1).alias("missing"))


def offsets_for_time(records: DataFrame, at: str) -> DataFrame:
    """Per partition, the lowest offset whose timestamp is at or after ``at``.

    ``records_from`` counts distinct records from that offset on, whatever
    their timestamps.
    """
    ids = records.select(*RECORD_ID, "timestamp").dropDuplicates(RECORD_ID)
    t = F.lit(at).cast("timestamp")
    starts = ids.groupBy("topic", "partition").agg(
        F.min(F.when(F.col("timestamp") >= t, F.col("offset"))).alias("start_offset"))
    counted = (ids.join(starts, ["topic", "partition"])
               .groupBy("topic", "partition", "start_offset")
               .agg(F.count_if(F.col("offset") >= F.col("start_offset")).alias("records_from")))
    return counted.select("partition", "start_offset", F.col("records_from").cast("long"))
