"""Analytics over the counts: rankings, vocabulary growth, trends, anomalies and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.time import utc_day

MINUTE_US = 60 * 1_000_000


def top_words(totals: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words; ties by word in code-point (UTF-8 byte) order.

    ``orderBy().limit()`` plans as a per-task top-n followed by one small merge.
    """
    top = totals.orderBy(F.desc("cnt"), F.asc("word")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("cnt"), F.asc("word")))
    return top.select(rank.cast("int").alias("rank"), "word", "cnt")


def top_words_per_window(windows: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words of every window.

    A rank filter over a window function becomes a group limit that also runs
    before the shuffle, so each map task sends at most ``n`` rows per window.
    """
    w = Window.partitionBy("window_start").orderBy(F.desc("cnt"), F.asc("word"))
    return (windows.select("window_start", "word", "cnt", F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= n)
            .select("window_start", F.col("rank").cast("int"), "word", "cnt"))


SESSION_SIZE_BUCKETS = ["1", "2-5", "6-10", "11-50", "51-100", "101+"]


def session_size_bucket(col: str = "cnt"):
    c = F.col(col)
    return (F.when(c <= 1, "1").when(c <= 5, "2-5").when(c <= 10, "6-10")
            .when(c <= 50, "11-50").when(c <= 100, "51-100").otherwise("101+"))


def session_size_histogram(sessions: DataFrame) -> DataFrame:
    per_word = (sessions.groupBy(session_size_bucket().alias("bucket"), "word")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("cnt").alias("occ")))
    return per_word.groupBy("bucket").agg(
        F.sum("n").cast("long").alias("sessions"),
        F.count(F.lit(1)).alias("words"),
        F.sum("occ").cast("long").alias("occurrences"))


def word_days(words: DataFrame) -> DataFrame:
    """Occurrences per word and UTC day, with the day's first and last time."""
    return (words.groupBy("word", utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last")))


def vocabulary_growth_daily(words: DataFrame) -> DataFrame:
    wd = word_days(words)
    per_day = wd.groupBy("day").agg(F.count(F.lit(1)).alias("active_words"),
                                    F.sum("n").cast("long").alias("tokens"))
    first = (wd.groupBy("word").agg(F.min("day").alias("day"))
             .groupBy("day").agg(F.count(F.lit(1)).alias("new_words")))
    # One row per day with data: a table bounded by the time span.
    cumulative = F.sum("new_words").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return (per_day.join(first, "day", "left")
            .select("day", "active_words", F.coalesce("new_words", F.lit(0)).cast("long").alias("new_words"),
                    "tokens")
            .select("day", "active_words", "new_words",
                    cumulative.cast("long").alias("cumulative_words"), "tokens"))


def word_first_last_seen(words: DataFrame) -> DataFrame:
    return (word_days(words).groupBy("word")
            .agg(F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
                 F.count(F.lit(1)).alias("active_days"), F.sum("n").cast("long").alias("cnt")))


def total_alert_crossings(words: DataFrame, threshold: int = 10) -> DataFrame:
    """Time of each word's occurrence number ``threshold + 1`` in event-time order.

    Equal times are pre-aggregated first; that occurrence lies among the first
    ``threshold + 1`` distinct times, and a group limit keeps only those per
    word before the shuffle.
    """
    k = threshold + 1
    points = words.groupBy("word", "ts").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("word").orderBy("ts")
    first = points.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    running = first.withColumn("_c", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    crossed = running.where(F.col("_c") >= k).groupBy("word").agg(F.min("ts").alias("crossed_at"))
    totals = points.groupBy("word").agg(F.sum("n").cast("long").alias("cnt"))
    return crossed.join(totals, "word").select("word", "crossed_at", "cnt")


def window_distinct_words(tokens: DataFrame, seconds: int = 60) -> DataFrame:
    """Per window: distinct words, occurrences and records with a token (position 0 marks one)."""
    start = F.window("ts", f"{seconds} seconds").start
    per_word = (tokens.groupBy(start.alias("window_start"), "word")
                .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("position") == 0).alias("r")))
    return (per_word.groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("words"), F.sum("n").cast("long").alias("tokens"),
                 F.sum("r").cast("long").alias("records"))
            .select("window_start",
                    (F.col("window_start") + F.expr(f"INTERVAL {seconds} SECONDS")).alias("window_end"),
                    "words", "tokens", "records"))


def phrases(lines: DataFrame) -> DataFrame:
    """Occurrences of every two tokens that follow each other in a line's ``tokens``."""
    pairs = F.greatest(F.size("tokens") - 1, F.lit(0))
    both = F.arrays_zip(F.slice("tokens", F.lit(1), pairs).alias("word"),
                        F.slice("tokens", F.lit(2), pairs).alias("next_word"))
    return (lines.select(F.explode_outer(both).alias("p")).where(F.col("p").isNotNull())
            .groupBy(F.col("p")["word"].alias("word"), F.col("p")["next_word"].alias("next_word"))
            .agg(F.count("*").alias("cnt")))


def phrase_lift(phrases: DataFrame) -> DataFrame:
    """Add ``lift``: occurrences over those expected if words followed each other by chance."""
    firsts = phrases.groupBy("word").agg(F.sum("cnt").alias("_first"))
    seconds = phrases.groupBy("next_word").agg(F.sum("cnt").alias("_second"))
    everything = phrases.agg(F.sum("cnt").cast("double")).scalar()
    lift = F.col("cnt") * everything / (F.col("_first").cast("double") * F.col("_second"))
    return (phrases.join(firsts, "word").join(seconds, "next_word")
            .select("word", "next_word", "cnt", lift.alias("lift")))


# Decay of the trend score: weight 0.5 per ``HALF_LIFE_SECONDS``.
HALF_LIFE_SECONDS = 600
# Scores are summed in blocks anchored at the block start, so exponents stay
# small.  A block is 36 half-lives long: even a total of 2^63 from more than 32
# blocks back is below 2^-1074, the smallest number a double can hold.
TREND_BLOCK_SECONDS = 6 * 3600
TREND_REACH_BLOCKS = 32


def word_trend_ewma(windows: DataFrame) -> DataFrame:
    """score_i = cnt_i + score_(i-1) * 0.5^((start_i - start_(i-1)) / 600 s), per word.

    Unrolled, score_i = sum_j cnt_j * 0.5^((t_i - t_j) / 600).  It is computed
    without a sequential pass: a running sum inside each 6-hour block (anchored
    at the block start) plus the decayed totals of the preceding blocks.
    """
    h, b = float(HALF_LIFE_SECONDS), TREND_BLOCK_SECONDS
    t = F.unix_seconds("window_start")
    rows = windows.select("word", "window_start", "cnt",
                          F.floor(t / F.lit(b)).alias("_blk"), t.alias("_t"))
    rows = rows.withColumn("_off", (F.col("_t") - F.col("_blk") * F.lit(b)) / F.lit(h))
    rows = rows.withColumn("_v", F.col("cnt") * F.pow(F.lit(2.0), F.col("_off")))
    in_block = Window.partitionBy("word", "_blk").orderBy("_t") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_local", F.sum("_v").over(in_block))
    blocks = rows.groupBy("word", "_blk").agg(F.sum("_v").alias("_tot"))
    earlier = Window.partitionBy("word").orderBy("_blk").rangeBetween(-TREND_REACH_BLOCKS, -1)
    carry = F.aggregate(
        "_earlier", F.lit(0.0),
        lambda total, e: total + e["_tot"] * F.pow(F.lit(2.0), (e["_blk"] - F.col("_blk")) * F.lit(b / h)))
    carried = (blocks.withColumn("_earlier", F.collect_list(F.struct("_blk", "_tot")).over(earlier))
               .select("word", "_blk", carry.alias("_carry")))
    scored = rows.join(carried, ["word", "_blk"])
    score = (F.col("_local") + F.col("_carry")) * F.pow(F.lit(2.0), -F.col("_off"))
    return scored.select("word", "window_start", "cnt", score.alias("score"))


def window_count_anomalies(windows: DataFrame, train_from: str, score_from: str,
                           min_count: int = 10, sigmas: int = 3) -> DataFrame:
    """Windows from ``score_from`` on far above the word's per-minute level in training.

    Training covers every minute in [train_from, score_from), empty minutes
    counting 0; mean m and population deviation s come from exact integer sums,
    and ``cnt > m + sigmas * s`` is decided in exact arithmetic.
    """
    t0, t1 = F.lit(train_from).cast("timestamp"), F.lit(score_from).cast("timestamp")
    train = windows.where((F.col("window_start") >= t0) & (F.col("window_start") < t1))
    stats = train.groupBy("word").agg(F.sum("cnt").cast("decimal(38,0)").alias("S"),
                                      F.sum(F.col("cnt") * F.col("cnt")).cast("decimal(38,0)").alias("Q"))
    scored = windows.where((F.col("window_start") >= t1) & (F.col("cnt") > min_count))
    n_minutes = ((F.unix_seconds(t1) - F.unix_seconds(t0)) / 60).cast("decimal(38,0)")
    joined = scored.join(stats, "word", "left").select(
        "word", "window_start", "cnt",
        F.coalesce("S", F.lit(0).cast("decimal(38,0)")).alias("S"),
        F.coalesce("Q", F.lit(0).cast("decimal(38,0)")).alias("Q"),
        n_minutes.alias("N"))
    c = F.col("cnt").cast("decimal(38,0)")
    diff = F.col("N") * c - F.col("S")                     # N * (cnt - m)
    var_n2 = F.col("N") * F.col("Q") - F.col("S") * F.col("S")  # N^2 * s^2
    far = (diff > 0) & (diff * diff > F.lit(sigmas * sigmas) * var_n2)
    mean = F.col("S").cast("double") / F.col("N").cast("double")
    spread = F.sqrt(F.greatest(var_n2.cast("double"), F.lit(0.0))) / F.col("N").cast("double")
    return joined.where(far).select("word", "window_start", "cnt",
                                    mean.alias("baseline"), spread.alias("spread"))


def next_window_forecast(windows: DataFrame, day_start: str, min_history: int = 500,
                         history_minutes: int = 15) -> DataFrame:
    """Forecast every minute of the day starting at ``day_start`` for busy words.

    Busy words have at least ``min_history`` occurrences before the day.  The
    forecast for a minute is the median of the previous ``history_minutes``
    minute counts (empty minutes counting 0): the point forecast that minimizes
    absolute error when recent minutes are representative.  It uses only
    earlier minutes.  The dense grid holds one row per busy word and minute.
    """
    d0 = F.lit(day_start).cast("timestamp")
    busy = (windows.where(F.col("window_start") < d0).groupBy("word")
            .agg(F.sum("cnt").alias("_hist")).where(F.col("_hist") >= min_history).select("word"))
    lead = history_minutes
    start_us = F.unix_micros(d0) - F.lit(lead * MINUTE_US)
    grid = busy.select("word", F.explode(F.sequence(F.lit(0), F.lit(1440 + lead - 1))).alias("_m")) \
        .select("word", F.timestamp_micros(start_us + F.col("_m").cast("long") * F.lit(MINUTE_US)).alias("window_start"))
    recent = windows.where((F.col("window_start") >= F.timestamp_micros(start_us))
                           & (F.col("window_start") < d0 + F.expr("INTERVAL 1 DAY"))) \
        .select("word", "window_start", "cnt")
    dense = grid.join(recent, ["word", "window_start"], "left").fillna(0, ["cnt"])
    w = Window.partitionBy("word").orderBy("window_start").rowsBetween(-history_minutes, -1)
    previous = F.sort_array(F.collect_list("cnt").over(w))
    median = F.get(previous, F.floor(F.size(previous) / 2).cast("int"))
    predicted = F.coalesce(median.cast("double"), F.lit(0.0))
    return (dense.select("word", "window_start", predicted.alias("predicted"))
            .where(F.col("window_start") >= d0))
