"""Mixing sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.llm.tables import WORD_PATTERN, read_table, saved, text_or_empty, unit_draw

SOURCE_WEIGHTS = (3.0, 1.0, 2.0)   # repeat over the sources in code-point order
MIX_SHARE = 1.5                    # words of the mix for each word of the corpus
MAX_EPOCHS = 2.0                   # a source gives at most this many times its size
# Sampling keys fall into this many blocks; only one block of a source is sorted.
KEY_BLOCKS = 1024
PROSE_WORD_LENGTHS = (3.0, 12.0)   # mean characters a word, white space included
UNLIKE_PROSE_QUALITY = 0.25


def source_targets(sizes: DataFrame) -> DataFrame:
    """Word budget of each source, from one row per source (``source``, ``source_size``).

    Sources share the mix by weight.  One that would pass its limit stops there
    and the excess goes to the others by weight: ordered by limit per unit of
    weight, a source is limited when an equal level for it and all later ones
    would lie above its own.
    """
    everything = Window.partitionBy(F.lit(0))
    weights = F.array(*[F.lit(w) for w in SOURCE_WEIGHTS])
    position = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    limited = (sizes
               .withColumn("weight", F.get(weights, F.pmod(position, F.lit(len(SOURCE_WEIGHTS)))))
               .withColumn("limit", F.col("source_size") * MAX_EPOCHS)
               .withColumn("level", F.col("limit") / F.col("weight")))
    by_level = everything.orderBy("level", F.col("source").asc_nulls_last())
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    later = by_level.rowsBetween(0, Window.unboundedFollowing)
    shared = ((F.sum("source_size").over(everything) * MIX_SHARE
               - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / F.sum("weight").over(later))
    # The first source that an equal level leaves below its limit sets that level for the rest.
    level = F.min(F.when(F.col("shared") < F.col("level"), F.struct("level", "source", "shared")))
    return (limited.withColumn("shared", shared)
            .withColumn("open", level.over(everything)["shared"])
            .select("source", "source_size",
                    F.least("limit", F.col("open") * F.col("weight")).alias("target")))


def prose_quality(size: Column, chars: Column) -> Column:
    """Sampling weight of a document: lower where its mean word length is unlike prose."""
    return F.when((chars / size).between(*PROSE_WORD_LENGTHS), 1.0).otherwise(UNLIKE_PROSE_QUALITY)


def mix_sources(docs: DataFrame, seed: int = 1) -> DataFrame:
    """How many words the mix takes of every document.

    A source first gives complete epochs.  The rest of its budget is filled by
    weighted sampling without replacement: a document's key is an exponential
    draw divided by its quality weight, and documents are taken in key order
    while the running sum of their words stays nearest to the budget.  Keys are
    summed by block first, so only the block where the budget ends is sorted.

    Returns ``doc_id``, ``size`` (words; none in a null text), ``source_size``,
    ``target``, ``taken``, ``copies`` and ``source``.  Null sources form one source; rows
    that repeat draw the same key and are summed one after another.
    """
    text = text_or_empty()
    size = F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")
    sized = docs.select("doc_id", "source", size.alias("size"), F.char_length(text).alias("chars"))
    draw = -F.log(unit_draw(F.lit(seed), F.col("doc_id"))) / prose_quality(F.col("size"), F.col("chars"))
    # 1 - exp(-draw) spreads the keys over (0, 1) in the same order.
    block = F.least((KEY_BLOCKS * (1 - F.exp(-F.col("draw")))).cast("int"), F.lit(KEY_BLOCKS - 1))
    keyed = saved(sized.withColumn("draw", F.when(F.col("size") > 0, draw).otherwise(F.lit(0.0)))
                  .withColumn("block", block).drop("chars"), "mixing-keys")

    blocks = keyed.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    targets = source_targets(blocks.groupBy("source").agg(F.sum("block_size").alias("source_size")))
    targets = (targets
               .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(
                   F.col("target") / F.col("source_size"))).otherwise(0).cast("long"))
               .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    upto = F.sum("block_size").over(Window.partitionBy("source").orderBy("block"))
    plan = (blocks.withColumn("upto", upto)
            .join(targets.withColumnRenamed("source", "of_source"),
                  F.col("source").eqNullSafe(F.col("of_source")))
            .withColumn("before", F.col("upto") - F.col("block_size"))
            .select(F.col("source").alias("of_source"), F.col("block").alias("of_block"),
                    "source_size", "target", "epochs", "rest", "before", "upto"))
    planned = keyed.join(plan, F.col("source").eqNullSafe(F.col("of_source"))
                         & (F.col("block") == F.col("of_block")))

    ends_here = (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("upto"))
    whole = planned.where(~ends_here).withColumn(
        "chosen", ((F.col("rest") > 0) & (F.col("upto") <= F.col("rest"))).cast("long"))
    in_order = Window.partitionBy("source").orderBy("draw", "doc_id", "size") \
        .rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("before") + F.sum("size").over(in_order) - F.col("size") / 2
    split = planned.where(ends_here).withColumn("chosen", (middle < F.col("rest")).cast("long"))
    copies = F.col("epochs") + F.col("chosen")
    return whole.unionByName(split).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * copies).alias("taken"), copies.alias("copies"), "source")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, with all its columns.

    Rows that share an id are told apart by source and number of words; rows alike
    in all three are taken equally often.  Null ids count as one shared id, and an
    empty table gives an empty mix.
    """
    counts = mix_sources(docs).where("copies > 0").groupBy("doc_id", "source", "size").agg(
        F.max("copies").alias("copies"))
    size = F.regexp_count(F.coalesce(docs["text"], F.lit("")), F.lit(WORD_PATTERN)).cast("long")
    same = (docs["doc_id"].eqNullSafe(counts["doc_id"]) & docs["source"].eqNullSafe(counts["source"])
            & (size == counts["size"]))
    repeated = F.array_repeat(F.struct(*[docs[c] for c in docs.columns]), counts["copies"].cast("int"))
    return docs.join(counts, same).select(F.explode(repeated).alias("document")).select("document.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The words that the mix takes of every document of the corpus."""
    return mix_sources(read_table(spark, root, "documents"))
