"""The nearest known word to each of many unknown ones, by edit distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.session import stored

# Words at most this far apart are found through a piece that they share.
CLOSE = 2
# Known words that a far search compares at a time.
BLOCK = 4096


def _pieces(length: Column) -> list[tuple[int, Column, Column]]:
    """Number, start and size of the ``CLOSE + 1`` even pieces of a word of this length."""
    cuts = [F.floor(length * i / (CLOSE + 1)).cast("int") for i in range(CLOSE + 2)]
    return [(i, start, end - start) for i, (start, end) in enumerate(zip(cuts, cuts[1:]))]


def _key(length: Column, i: int, piece: Column) -> Column:
    return F.struct(length.alias("length"), F.lit(i).alias("i"), piece.alias("piece"))


def _nearest(pairs: DataFrame) -> DataFrame:
    """The best known word of each: the smallest distance, then the greatest count, then the first word."""
    best = F.min(F.struct("distance", (-F.col("cnt")).alias("less"), "known")).alias("best")
    return pairs.groupBy("word").agg(best).select(
        "word", F.col("best.known").alias("suggestion"), F.col("best.distance").alias("distance"),
        (-F.col("best.less")).alias("cnt"))


def close_words(words: DataFrame, known: DataFrame) -> DataFrame:
    """The nearest known word of each word that has one within ``CLOSE`` edits.

    Few edits leave one of the even pieces of the known word whole, and move it
    by no more places than there are edits.  So only words that share a piece at
    about the same place are compared.  Pieces of the shortest words are empty.
    """
    length = F.char_length("known")
    index = known.withColumn("key", F.explode(F.array_compact(F.array(*[
        F.when((length > CLOSE) | F.lit(i == 0), _key(length, i, F.substring("known", start + 1, size)))
        for i, start, size in _pieces(length)]))))
    own, other = F.char_length("word"), F.col("length")
    moved = [F.when((start + by >= 0) & (start + by + size <= own),
                    _key(other, i, F.substring("word", start + by + 1, size)))
             for i, start, size in _pieces(other) for by in range(-CLOSE, CLOSE + 1)]
    sought = (words.withColumn("length", F.explode(F.sequence(F.greatest(own - CLOSE, F.lit(1)), own + CLOSE)))
              .select("word", F.explode(F.array_distinct(F.array_compact(F.array(*moved)))).alias("key")))
    pairs = sought.join(index, "key").withColumn("distance", F.levenshtein("word", "known"))
    return _nearest(pairs.where(F.col("distance") <= CLOSE))


def nearest_words(words: DataFrame, known: DataFrame) -> DataFrame:
    """The known word at the smallest edit distance from each word, however far away.

    ``words`` has distinct, non-null ``word``; ``known`` has ``word`` and ``cnt``.
    An edit inserts, deletes or replaces one code point.  Returns ``word``,
    ``suggestion``, ``distance`` and ``cnt``; among equally near words the more
    frequent one wins, then the first in code-point order.  The empty word is
    never suggested.  Without any known word there are no rows.

    Words without a close relative are compared with all known words, block by
    block, except those too long to be nearer than the shortest one.
    """
    known = known.where("word <> ''").select(F.col("word").alias("known"), "cnt")
    close = stored(close_words(words, known), "close-words")
    size = known.agg(F.count("*").alias("n"), F.min(F.char_length("known")).alias("shortest")).head()
    blocks = max(1, -(-size["n"] // BLOCK))
    far = (words.join(close, "word", "left_anti")
           .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    own = F.char_length("word")
    reach = own + F.greatest(own, F.lit(size["shortest"] or 0))
    # Each word takes the best of a block at once: pairs are never listed.
    members = (known.groupBy(F.pmod(F.xxhash64("known"), F.lit(blocks)).cast("int").alias("block"))
               .agg(F.collect_list(F.struct("known", "cnt")).alias("members")))
    distances = F.transform(F.filter("members", lambda m: F.char_length(m["known"]) <= reach), lambda m: F.struct(
        F.levenshtein(F.col("word"), m["known"]).alias("distance"), (-m["cnt"]).alias("less"), m["known"].alias("known")))
    best = far.join(members, "block").select("word", F.array_min(distances).alias("best")).where("best IS NOT NULL")
    return close.unionByName(_nearest(best.select(
        "word", "best.distance", "best.known", (-F.col("best.less")).alias("cnt"))))
