"""MinHash fingerprints of documents, and near copies found through them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.overlap import BLOCK, compare_blocks, components, set_number, visits
from wordtide.llm.tables import gives_memory_back, read_table, saved, text_or_empty
from wordtide.llm.words import mix, packed, packed_shingle_sets, shingle_sets, unpacked

PERMUTATIONS = 128
BANDS = 32                     # of four rows each: pairs at 0.75 meet in some band, 99.999% of them
_random = np.random.default_rng(128)
_FACTORS = _random.integers(0, 1 << 31, (PERMUTATIONS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, (PERMUTATIONS, 1), dtype=np.uint32)
SLOTS = 1 << 20                # texts to compare are announced by slots of their hashes: never more than these
_BLOCK = 2048                  # shingles permuted at a time, so that the block stays in the cache


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of every universal hash permutation over a set of shingles."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(PERMUTATIONS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), _BLOCK):
        permuted = _FACTORS * values[start:start + _BLOCK]
        permuted += _OFFSETS
        np.minimum(least, permuted.min(axis=1), out=least)
    return mix(least.astype(np.uint64)).astype(">u2")


def fingerprints(texts: list[str]) -> list[np.ndarray]:
    return [signature(s) for s in shingle_sets([t.encode("utf-8", "surrogatepass") for t in texts])]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal minima: an estimate of the Jaccard similarity of the shingle sets."""
    return float((a == b).mean())


def in_order_with_next(docs: DataFrame, near: DataFrame | None) -> DataFrame:
    """Deal texts out in id order so that every row meets the row after it.

    Ranges of ids go to one partition each.  The first row of a range is also
    sent to the end of the range before it, marked ``follows``; the first row of
    all follows the last.  Rows of ``near`` (``doc_id``, ``near_id``) have no text
    and come just before the texts of their id.  Nothing but the range limits
    reaches the driver.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.lit(None).cast("long").alias("near_id"),
                       text_or_empty().alias("text"))
    limits = rows.agg(F.min("id").alias("first"), F.percentile_approx(
        "id", [i / ranges for i in range(1, ranges)], 20 * ranges).alias("limits")).head()
    starts = np.unique([limits["first"], *(limits["limits"] or [])]) \
        if limits["first"] is not None else np.zeros(1, np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(int(starts[0])).to_numpy(zero_copy_only=False)
            known = batch.column(0).is_valid().to_numpy(zero_copy_only=False)
            part = np.searchsorted(starts, ids, side="right") - 1
            first = np.flatnonzero((ids == starts[part]) & known & batch.column(1).is_null().to_numpy(zero_copy_only=False))
            rows = np.r_[np.arange(len(ids)), first]
            dealt = np.r_[part, (part[first] - 1) % len(starts)].astype(np.int32)
            follows = np.r_[np.zeros(len(ids), bool), np.ones(len(first), bool)]
            out = pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), packed(batch.column(2))], ["id", "near_id", "text"]).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(dealt), pa.array(follows), *out.columns], ["part", "follows", "id", "near_id", "text"])

    if near is not None:
        rows = rows.union(near.where("doc_id IS NOT NULL").select("doc_id", "near_id", F.lit(None).cast("string")))
    return (rows.mapInArrow(deal, "part int, follows boolean, id long, near_id long, text binary")
            .repartitionById(len(starts), "part")
            .sortWithinPartitions("part", "follows", F.col("id").asc_nulls_first(), F.col("near_id").asc_nulls_last(),
                                  "text"))


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by the start of the following text."""
    cut = len(text) // 4
    return text[:len(text) - cut] + following[:cut]


def fingerprint_documents(docs: DataFrame, near: DataFrame | None = None) -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare them.

    The edited text has the last quarter of its characters replaced by the start
    of the next document's, in id order; after the last comes the first.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint`` and
    ``edited_fingerprint`` (hexadecimal, equal for equal texts) with the
    likeness of the fingerprint to the edited text's (``near_edited``) and the
    next document's (``near_next``), and with ``near_id`` from ``near``, which has
    one row for an id at most; the id itself where it has none.  A null text is
    empty; empty texts are alike; rows without an id come first; different texts
    of one id follow each other in a fixed order.
    """
    @gives_memory_back
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, near_ids = None, {}
        for batch in batches:
            size = 512
            for start in range(0, batch.num_rows, size):
                piece = batch.slice(start, size)
                ids, named = piece.column(2).to_pylist(), piece.column(3).to_pylist()
                near_ids |= {i: near_id for i, near_id in zip(ids, named) if near_id is not None}
                piece = piece.filter(piece.column(3).is_null())
                texts = [text.decode() for text in unpacked(piece.column(4).to_pylist())]
                rows = list(zip([near_ids.get(i, i) for i in piece.column(2).to_pylist()], piece.column(1).to_pylist(),
                                piece.column(2).to_pylist(), texts, fingerprints(texts)))
                near_ids = {i: near_ids[i] for i in ids[-1:] if i in near_ids}    # its texts may go on
                if not rows:
                    continue
                rows = ([held] if held else []) + rows
                # A row that only follows is no result; the last row waits for the next piece.
                pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a[1]]
                held = rows[-1]
                changed = [edited(a[3], b[3]) for a, b in pairs]
                out = [(a[2], len(a[3]), hashlib.sha256(text.encode()).hexdigest(),
                        a[4].tobytes().hex(), print_.tobytes().hex(),
                        likeness(a[4], print_), likeness(a[4], b[4]), a[0])
                       for (a, b), text, print_ in zip(pairs, changed, fingerprints(changed))]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(names, row)) for row in out], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                        ("near_edited", pa.float64()), ("near_next", pa.float64()), ("near_id", pa.int64())])
    names = schema.names
    return in_order_with_next(docs, near).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double, near_id long")


@gives_memory_back
def _set_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(set_number(s), signature(s).tobytes())
                for s in shingle_sets(batch.column(2).cast(pa.binary()).to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([number for number, _ in sets], pa.int64()),
             pa.array([prints for _, prints in sets], pa.binary())], ["doc_id", "text_hash", "set", "fingerprint"])


def _packed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), packed(batch.column(1))], ["set", "shingles"])


def near_copies(docs: DataFrame) -> DataFrame:
    """Connect documents whose fingerprints share a band and whose shingle sets are alike.

    Fingerprints only propose; the Jaccard similarity of the shingles decides.
    Equal sets collapse first.  Every set of a bucket is compared with the
    bucket's smallest, and those unlike it with all the others, block by block.
    Returns ``doc_id`` and ``near_id``, the smallest id that links lead to, for
    all but that document itself.  A text without words has no near copies.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")) \
        .select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    documents = saved(texts.mapInArrow(_set_prints, "doc_id long, text_hash long, set long, fingerprint binary"),
                      "fingerprints").where("set <> 0")
    # One row stands for each set: ids may be missing or name several texts.
    one = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    sets = documents.groupBy("set").agg(F.min(one).alias("one"), F.min("fingerprint").alias("fingerprint"))

    size = 2 * PERMUTATIONS // BANDS
    banded = sets.select("set", F.posexplode(F.array(
        *[F.substring("fingerprint", 1 + i * size, size) for i in range(BANDS)])).alias("band", "part"))
    banded = banded.select("set", F.xxhash64("band", "part").alias("family"))
    # Buckets of several bands often have the same members; one of them will do.
    buckets = (banded.groupBy("family").agg(F.min("set").alias("centre"), F.count("*").alias("size"),
                                            F.bit_xor(F.xxhash64("set")).alias("members"))
               .where("size > 1").groupBy("centre", "size", "members").agg(F.min("family").alias("family"))
               .withColumn("parts", F.ceil(F.col("size") / BLOCK)))
    members = saved(banded.join(buckets.drop("members"), "family")
                    .withColumn("part", F.pmod(F.xxhash64("set"), F.col("parts"))), "buckets")
    met = saved(members.select("set").distinct().join(sets, "set")
                .select("set", F.col("one.doc_id").alias("id"), F.col("one.text_hash").alias("hash")), "met")
    # Texts that share no band stay where they are: only those in a wanted slot move.  They go
    # from step to step compressed, for their shingles take three times the room.
    slots = met.select(F.pmod("hash", F.lit(SLOTS)).alias("slot")).distinct()
    shingles = saved(texts.join(F.broadcast(slots), F.pmod("text_hash", F.lit(SLOTS)) == F.col("slot"), "left_semi")
                     .join(met, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
                     .dropDuplicates(["set"]).select("set", "text").mapInArrow(_packed_rows, "set long, shingles binary"),
                     "texts-met")

    steps = members.where("set <> centre").select(
        F.xxhash64("centre", F.pmod(F.xxhash64("set"), F.col("parts"))).alias("step"), "centre", "set").distinct()
    links = compare_blocks(steps.select("step", F.col("centre").alias("set")).distinct(),
                           steps.select("step", "set").distinct(), shingles, "links-to-centres", packed_shingle_sets)
    joined = links.select(F.col("a").alias("centre"), F.col("b").alias("set"), F.lit(True).alias("found")).distinct()
    members = saved(members.join(joined, ["centre", "set"], "left").withColumn(
        "joined", F.col("found").isNotNull() | (F.col("set") == F.col("centre"))), "joined")
    sizes = members.select("family", "size", "parts").distinct()
    nothing = docs.sparkSession.createDataFrame([], "a long, b long")     # buckets meet within themselves only
    more = compare_blocks(*visits(members.select("family", "set", "part", "joined"), nothing, sizes),
                          shingles, "links-left", packed_shingle_sets)

    roots = components(links.unionByName(more))
    named = documents.join(roots, F.col("set") == F.col("node"), "left") \
        .select("doc_id", F.coalesce("root", "set").alias("root"))
    least = named.groupBy("root").agg(F.min("doc_id").alias("near_id"))
    return named.join(least, "root").where("doc_id <> near_id").select("doc_id", "near_id")


def fingerprints_with_copies(docs: DataFrame) -> DataFrame:
    """Fingerprint all documents and say which are near copies of each other.

    ``near_id`` is the smallest id among the document and those that links between
    near copies lead to.  Rows that share an id share the smallest ``near_id`` of
    their texts; without an id it is null.
    """
    near = near_copies(docs).groupBy("doc_id").agg(F.min("near_id").alias("near_id"))
    return fingerprint_documents(docs, near)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints and near copies of every document of the corpus."""
    return fingerprints_with_copies(read_table(spark, root, "documents"))
