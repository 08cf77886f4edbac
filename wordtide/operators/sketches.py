"""Bounded-memory summaries of the word stream.

* distinct words: HyperLogLog++ (``approx_count_distinct``), per window or overall;
* quantiles: Greenwald-Khanna style summaries (``percentile_approx``);
* heavy hitters: frequent-items summaries (``approx_top_k``);
* point totals: a count-min sketch whose cells are counted by a Spark aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.time import window_floor

# Relative standard deviations of the distinct-count sketches.
WINDOW_DISTINCT_RSD = 0.01
TOTAL_DISTINCT_RSD = 0.004
# Rank accuracy of the quantile summaries (relative rank error 1 / accuracy).
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_window(words: DataFrame, seconds: int = 60,
                               rsd: float = WINDOW_DISTINCT_RSD) -> DataFrame:
    return (words.groupBy(window_floor("ts", seconds).alias("window_start"))
            .agg(F.approx_count_distinct("word", rsd).cast("long").alias("words_est"),
                 F.count(F.lit(1)).alias("tokens")))


def approx_distinct(words: DataFrame, rsd: float = TOTAL_DISTINCT_RSD) -> DataFrame:
    return words.agg(F.approx_count_distinct("word", rsd).cast("long").alias("words_est"),
                     F.count(F.lit(1)).alias("tokens"))


def quantiles(df: DataFrame, col: str, qs: list[float], names: list[str], by: list[str] | None = None,
              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of ``col`` (optionally per group) with exact count and maximum."""
    aggs = [F.count(F.lit(1)).alias("_n"), F.max(col).alias("_max"),
            F.percentile_approx(col, qs, accuracy).alias("_q")]
    g = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return g.select(*(by or []), "_n", "_max",
                    *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(names)])


# Words a frequent-items summary keeps; its error is a small part of N / TRACKED_WORDS.
TRACKED_WORDS = 10_000


def heavy_hitters(words: DataFrame, share: float = 0.01, tracked: int = TRACKED_WORDS) -> DataFrame:
    """Words that make up at least ``share`` of all occurrences, with estimated counts.

    At most ``1 / share`` words can; twice as many of the most frequent are
    looked at.  An estimate may fall short by the summary's error, so words up
    to a twentieth below the share are returned too.
    """
    found = words.agg(F.expr(f"approx_top_k(word, {int(2 / share)}, {tracked})").alias("top"),
                      F.count(F.lit(1)).alias("n"))
    return (found.select("n", F.inline("top"))
            .where(F.col("count") >= F.col("n") * F.lit(0.95 * share))
            .select(F.col("item").alias("word"), F.col("count").alias("est_cnt")))


# Count-min sketch shape: error at most N * e / width with probability
# 1 - exp(-depth) per lookup.
CMS_WIDTH = 4096
CMS_DEPTH = 6


def _cells(word, width: int, depth: int):
    return F.array(*[F.struct(F.lit(i).alias("row"),
                              F.pmod(F.xxhash64(F.lit(i), word), F.lit(width)).alias("cell"))
                     for i in range(depth)])


def count_min_sketch(words: DataFrame, width: int = CMS_WIDTH, depth: int = CMS_DEPTH) -> DataFrame:
    """The sketch as a table of (row, cell, n): at most depth * width rows."""
    return (words.select(F.explode(_cells(F.col("word"), width, depth)).alias("c"))
            .groupBy("c.row", "c.cell").agg(F.count(F.lit(1)).alias("n")))


def sketch_lookup(requests: DataFrame, sketch: DataFrame, width: int = CMS_WIDTH,
                  depth: int = CMS_DEPTH) -> DataFrame:
    """Estimated totals for requested words: never below the true count.

    The sketch has at most depth * width rows, a size fixed by its shape, so it
    is broadcast.
    """
    probes = requests.select("watch_id", "word", F.explode(_cells(F.col("word"), width, depth)).alias("c")) \
        .select("watch_id", "word", "c.row", "c.cell")
    hit = probes.join(F.broadcast(sketch), ["row", "cell"], "left")
    est = hit.groupBy("watch_id", "word").agg(F.min(F.coalesce("n", F.lit(0))).alias("est_cnt"))
    return requests.select("watch_id", "word").join(est, ["watch_id", "word"], "left") \
        .select("watch_id", "word",
                F.when(F.col("word").isNotNull(), F.coalesce("est_cnt", F.lit(0))).cast("long").alias("est_cnt"))
