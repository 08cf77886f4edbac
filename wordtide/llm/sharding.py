"""Sharding documents with a hierarchical weighted hash tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.llm.tables import read_table, saved, text_or_empty, unit_draw

# The standing layout: regions of racks of shard weights.  Shards added later
# open a region of their own, so no standing subtree changes its weight.
REGIONS = 4
RACKS_PER_REGION = 2
SHARDS_PER_RACK = 5
SHARDS = REGIONS * RACKS_PER_REGION * SHARDS_PER_RACK
RECORD_OVERHEAD_BYTES = 16

# Children of every node and their weights, one mapping for each level of the tree.
Tree = list[dict[int, dict[int, float]]]


def shard_tree(shards: int) -> Tree:
    """The tree over shards 0 to ``shards - 1``: the root's regions, their racks, their shards."""
    racks: list[list[int]] = []
    regions: list[list[int]] = []
    for shard in range(shards):
        if shard >= SHARDS or shard % SHARDS_PER_RACK == 0:
            if shard >= SHARDS or len(racks) % RACKS_PER_REGION == 0:
                regions.append([])
            regions[-1].append(len(racks))
            racks.append([])
        racks[-1].append(shard)
    return [
        {0: {i: float(sum(len(racks[r]) for r in region)) for i, region in enumerate(regions)}},
        {i: {r: float(len(racks[r])) for r in region} for i, region in enumerate(regions)},
        {r: {s: 1.0 for s in rack} for r, rack in enumerate(racks)},
    ]


def assign_shards(key: Column, tree: Tree) -> Column:
    """The shard of a key, found by weighted hash draws from the root to a leaf.

    At each node the child with the least exponential draw wins, so a child's
    share follows its weight.  Changing a shard's weight alters the draws of its
    ancestors only: rows move in or out of those subtrees alone.  Equal keys go
    together, null keys too.
    """
    node = F.lit(0)
    for depth, level in enumerate(tree):
        draw_key = F.struct(key.alias("key"), F.lit(depth).alias("depth"))
        children = F.create_map(*[column for parent, kids in level.items() for column in (
            F.lit(parent), F.array(*[F.struct(F.lit(kid).alias("child"), F.lit(weight).alias("weight"))
                                     for kid, weight in kids.items()]))])
        node = F.array_min(_draws(draw_key, children[node]))["child"]
    return node


def _draws(key: Column, children: Column) -> Column:
    return F.transform(children, lambda kid: F.struct(
        (-F.log(unit_draw(key, kid["child"])) / kid["weight"]).alias("draw"),
        kid["child"].alias("child")))


def number_slots(rows: DataFrame, group: str, key: str, blocks: int) -> DataFrame:
    """Number the rows of each group from 0 without gaps in column ``slot``.

    A group is numbered in hashed blocks, each starting where the blocks before
    it end, so no task holds a whole group.
    """
    rows = rows.withColumn("slot_block", F.pmod(F.xxhash64(F.lit("slot"), key), F.lit(blocks)))
    starts = rows.groupBy(group, "slot_block").agg(F.count("*").alias("block_rows"))
    before = F.sum("block_rows").over(
        Window.partitionBy(group).orderBy("slot_block").rowsBetween(Window.unboundedPreceding, -1))
    starts = starts.select(group, "slot_block", F.coalesce(before, F.lit(0)).alias("first_slot"))
    numbered = rows.withColumn(
        "in_block", F.row_number().over(
            Window.partitionBy(group, "slot_block").orderBy(key)) - 1)
    return numbered.join(starts, [group, "slot_block"]).withColumn(
        "slot", (F.col("first_slot") + F.col("in_block")).cast("long")).drop(
        "slot_block", "first_slot", "in_block")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Place every document in a shard and number it there.

    The document id and the number of shards decide alone; one more shard takes
    rows only into itself.  Returns ``doc_id``, ``size`` (UTF-8 bytes plus a
    record overhead; a null text has none), ``text_crc32``, ``law``, ``shard``,
    ``slot`` and ``grown_shard`` (the shard if there were one more).  Repeated
    and null ids are placed together and numbered apart.
    """
    text = text_or_empty()
    facts = docs.select(
        "doc_id",
        (F.octet_length(text) + RECORD_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    placed = saved(facts.select(
        "*", assign_shards(F.col("doc_id"), shard_tree(shards)).alias("shard"),
        assign_shards(F.col("doc_id"), shard_tree(shards + 1)).alias("grown_shard")), "shards")
    blocks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return number_slots(placed, "shard", "doc_id", blocks).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents of the corpus in 40 shards."""
    return shard_documents(read_table(spark, root, "documents"))
