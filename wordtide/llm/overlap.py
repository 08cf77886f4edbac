"""Joining documents by the Jaccard similarity of their five-word shingles.

PartEnum finds the candidates.  Documents of like size split the space of
shingles into the same parts and enumerate subsets of those parts; a signature
is what a document holds in one subset.  Two similar sets differ in so few
shingles that some subset misses all the differences, so they share a signature.
Candidates are then compared exactly.  No link is lost, and copies are never
expanded into pairs: each document is first compared with the one it shares most
signatures with, and only documents left over are compared with their families.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.tables import gives_memory_back, read_table, saved, text_or_empty
from wordtide.llm.words import mix, packed, packed_shingle_sets, shingle_sets

PERCENT = 75                   # of the union that two linked documents share
# Documents of 2^b to 2^(b+1) - 1 shingles form band b.
ENUMERATED_BAND = 6            # below it, subsets of two out of three parts; from it on, single parts
PART_LOAD = 2.2                # shingles a part holds in the largest documents of its band
TRIPLE_LOAD = 3.9              # the same for a group of three parts
SPARE = 2                      # signatures kept beyond those that differences can spoil, and a few by size
SIGNATURES_SENT = 1 << 19      # signatures gathered before they are dealt out
SIGNATURES_MET = 1 << 22       # signatures brought together at a time
COMMON = 16                    # a signature of more families than this is common
OUTLINE = 16                   # 64-bit words of a set's outline
BLOCK = 1024                   # documents compared with as many others in one step
OUTLINES = 1 << 14             # outlines compared with as many others: they are far smaller than documents


@lru_cache(maxsize=64)
def _parts(band: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the parts of a band begin in the range of hashes, and a salt for each subset of parts."""
    top = 2 << band
    parts = int(top / PART_LOAD) + 1 if band >= ENUMERATED_BAND else 3 * (int(top / TRIPLE_LOAD) + 1)
    limits = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
    return limits, mix(np.arange(1, parts + 1, dtype=np.uint64) + np.uint64(band << 40))


def signatures(shingles: np.ndarray, sums: np.ndarray, band: int) -> tuple[np.ndarray, int]:
    """Signatures of a shingle set within a band, and how many a similar set shares at least.

    ``sums`` are running sums of the mixed shingles, starting at 0.  A similar
    set differs in a third of the shingles at most.  Each difference spoils one
    part, or half a group of three.  If more parts hold shingles than can be
    spoilt, empty subsets are needless, and so are the last parts beyond a spare.
    A similar set may have only three quarters of the shingles and a smaller spare.
    """
    limits, salts = _parts(band)
    edges = np.empty(len(limits) + 2, np.int64)
    edges[0], edges[-1] = 0, len(shingles)
    edges[1:-1] = np.searchsorted(shingles, limits)
    at = sums[edges]
    found, usable = at[1:] - at[:-1], edges[1:] != edges[:-1]
    spoilt, width = len(shingles) // 3, 1
    held = usable
    if band < ENUMERATED_BAND:      # every two parts out of three
        found, held = found.reshape(-1, 3), usable.reshape(-1, 3)
        found, held = (found + found[:, [1, 2, 0]]).ravel(), held | held[:, [1, 2, 0]]
        usable, held, spoilt, width = held.all(axis=1), held.ravel(), spoilt // 2, 3
    found = mix(found ^ salts)
    places = np.flatnonzero(usable)
    shared = len(places) - spoilt
    if shared <= 0:
        return found, shared
    needless = shared - (SPARE + len(shingles) // 32)
    if needless > 0:
        end, shared = width * places[-needless], shared - needless
        found, held = found[:end], held[:end]
    return found[held], min(shared, SPARE + 3 * len(shingles) // 4 // 32)


def bands_of(size: int) -> list[int]:
    """The bands in which a set of this size can meet a similar set that is no copy."""
    if size < 3:
        return []
    band = size.bit_length() - 1
    return [band, band + 1] if 100 * size >= PERCENT * (2 << band) else [band]


def set_number(shingles: np.ndarray) -> int:
    """A number for the content of a set; 0 for the empty set."""
    if not len(shingles):
        return 0
    value = mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64))
    return int(value.view(np.int64)[0]) or 1


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    return shingle_sets(column.cast(pa.binary()).to_pylist())


@gives_memory_back
def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(len(s), set_number(s)) for s in _sets(batch.column(1))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([n for n, _ in sets], pa.int64()),
             pa.array([number for _, number in sets], pa.int64())], ["doc_id", "n_shingles", "set"])


def outline(shingles: np.ndarray) -> np.ndarray:
    """A small bitmap with a mark for every shingle: a mark that only one of two sets has is a difference."""
    marks = np.zeros(64 * OUTLINE, np.uint8)
    marks[(shingles % np.uint64(len(marks))).astype(np.int64)] = 1
    return np.packbits(marks)


@gives_memory_back
def _outlined_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(len(s), outline(s)) for s in _sets(batch.column(1))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([n for n, _ in sets], pa.int64()),
             pa.array([marks.tobytes() for _, marks in sets], pa.binary()), packed(batch.column(1))],
            ["set", "n_shingles", "outline", "shingles"])


# A signature with the set that has it, the set's band, and how many a similar set shares.
_ROW = np.dtype([("signature", "<i8"), ("set", "<i8"), ("band", "<i2"), ("shared", "<i4")])


def _signature_blocks(buckets: int):
    """Signatures of all texts, packed by bucket: a row for each would cost more than its content."""
    def deal(rows: np.ndarray) -> pa.RecordBatch:
        bucket = (rows["signature"].view(np.uint64) >> np.uint64(32)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
        rows = rows[order]
        full = np.flatnonzero(np.diff(ends))
        return pa.RecordBatch.from_arrays(
            [pa.array(full, pa.int32()), pa.array([rows[ends[i]:ends[i + 1]].tobytes() for i in full], pa.binary())],
            ["bucket", "rows"])

    @gives_memory_back
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, waiting, size = set(), [], 0     # copies within a task give their signatures once
        for batch in batches:
            for shingles in _sets(batch.column(0)):
                number = set_number(shingles)
                bands = bands_of(len(shingles))
                if not bands or number in seen:
                    continue
                seen.add(number)
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles), dtype=np.uint64)])
                for band in bands:
                    found, shared = signatures(shingles, sums, band)
                    rows = np.empty(len(found), _ROW)
                    rows["signature"], rows["set"], rows["band"], rows["shared"] = \
                        found.view(np.int64), number, band, shared
                    waiting.append(rows)
                    size += len(rows)
                if size >= SIGNATURES_SENT:
                    yield deal(np.concatenate(waiting))
                    waiting, size = [], 0
        if waiting:
            yield deal(np.concatenate(waiting))

    return blocks


@gives_memory_back
def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each signature, every set but the smallest, with a smaller one that has it too (the centre).

    Only the smallest set of each signature stays in memory between rounds, so a
    signature may have any number of sets.
    """
    def meet(rows: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray]:
        rows = rows[np.lexsort((rows["set"], rows["signature"]))]
        new = np.ones(len(rows), bool)
        new[1:] = rows["signature"][1:] != rows["signature"][:-1]
        centre = rows[new][np.cumsum(new) - 1]
        later = rows["set"] != centre["set"]
        later[1:] &= new[1:] | (rows["set"][1:] != rows["set"][:-1])
        met, centre = rows[later], centre[later]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.ascontiguousarray(x)) for x in (
                met["signature"], met["set"], met["band"], met["shared"], centre["set"], centre["shared"])],
            ["signature", "set", "band", "shared", "centre", "centre_shared"]), rows[new]

    waiting, size = [], 0
    for batch in batches:
        for rows in batch.column(1).to_pylist():
            waiting.append(np.frombuffer(rows, _ROW))
            size += len(waiting[-1])
            if size >= SIGNATURES_MET:
                met, kept = meet(np.concatenate(waiting))
                yield met
                waiting, size = [kept], 0
    if waiting:
        yield meet(np.concatenate(waiting))[0]


def linked(a: int, b: int, common: int) -> bool:
    """Whether sets of ``a`` and ``b`` shingles with ``common`` in both are similar enough."""
    return 100 * common >= PERCENT * (a + b - common)


def _links(left: list[tuple[int, np.ndarray]], right: list[tuple[int, np.ndarray]]) -> list[tuple[int, int]]:
    """Links between two lists of sets, as few as connect what is linked."""
    known, place = left[0][1], slice(None)      # each set is sorted and distinct
    if len(left) > 1:
        known, place = np.unique(np.concatenate([s for _, s in left]), return_inverse=True)
    sizes = np.array([len(s) for _, s in left])
    starts = np.cumsum(sizes) - sizes
    root = {number: number for number, _ in left + right}

    def top(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    links = []
    for number, shingles in right:
        at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        mark = np.zeros(len(known), bool)
        mark[at[known[at] == shingles]] = True
        common = np.add.reduceat(mark[place], starts, dtype=np.int64)
        for i in np.flatnonzero(linked(sizes, len(shingles), common)).tolist():
            a, b = top(left[i][0]), top(number)
            if a != b:
                root[a] = b
                links.append((left[i][0], number))
    return links


def _comparison(read: Callable[[list[bytes]], Iterable[np.ndarray]]) -> Callable:
    @gives_memory_back
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links of each step, from rows (step, side, set, shingles) sorted by step."""
        step, sides = None, ([], [])

        def finish() -> pa.RecordBatch:
            links = _links(*sides) if sides[0] and sides[1] else []
            return pa.RecordBatch.from_arrays(
                [pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["a", "b"])

        for batch in batches:
            steps, which, numbers, rows = (column.to_pylist() for column in batch.columns)
            for row_step, side, number, shingles in zip(steps, which, numbers, read(rows)):
                if row_step != step:
                    yield finish()
                    step, sides = row_step, ([], [])
                sides[side].append((number, shingles))
        yield finish()

    return compare


def compare_blocks(left: DataFrame, right: DataFrame, shingles: DataFrame, name: str,
                   read: Callable[[list[bytes]], Iterable[np.ndarray]] = packed_shingle_sets) -> DataFrame:
    """Compare the sets of both sides of every ``step`` exactly; each side is a block of bounded size.

    ``read`` makes the sorted sets of what the column ``shingles`` holds.
    """
    rows = left.withColumn("side", F.lit(0)).unionByName(right.withColumn("side", F.lit(1)))
    rows = rows.join(shingles, "set").select("step", "side", "set", "shingles")
    return saved(rows.repartition("step").sortWithinPartitions("step")
                 .mapInArrow(_comparison(read), "a long, b long"), name)


def families(parents: DataFrame) -> DataFrame:
    """The ``root`` above every set, and whether links join it all the way there.

    ``parents`` has ``set``, ``root`` (its parent; itself at the top) and ``joined``.
    Every pass doubles the steps taken.
    """
    while True:
        above = parents.select(F.col("set").alias("root"), F.col("root").alias("next"),
                               F.col("joined").alias("next_joined"))
        further = saved(parents.join(above, "root").select(
            "set", F.col("next").alias("root"), (F.col("joined") & F.col("next_joined")).alias("joined"),
            (F.col("next") != F.col("root")).alias("moved")), "families")
        parents = further.drop("moved")
        if not further.where("moved").head(1):
            return parents


def components(edges: DataFrame) -> DataFrame:
    """The smallest node (``root``) reachable from every ``node`` of the edges ``a``, ``b``.

    Nodes link up with their smallest neighbour until only stars are left.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))).distinct())
        small = saved(small, "components")
        # Stars: every node has one smaller neighbour, which has none itself.
        stars = small.groupBy("a").count().where("count > 1").head(1) == [] and \
            small.join(small.select(F.col("a").alias("b")), "b", "left_semi").head(1) == []
        edges = small
        if stars:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _neighbours(met: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs of families that may hold a link, by the signatures that they share.

    A similar set shares a known number of signatures with a document.  If fewer
    of its signatures are common, the common ones are not needed to find it.
    """
    rows = met.select("signature", "band", "set", "shared").unionByName(
        met.select("signature", "band", F.col("centre").alias("set"), F.col("centre_shared").alias("shared")).distinct())
    rows = rows.join(members.select("set", "family"), "set")
    spread = (rows.select("signature", "family").distinct().groupBy("signature")
              .agg(F.count("*").alias("n_families")).where("n_families > 1"))
    rows = saved(rows.join(spread, "signature"), "signatures-met")
    held = rows.groupBy("set", "band").agg(
        F.max("shared").alias("least"), F.count_if(F.col("n_families") > COMMON).alias("common"))
    needs = held.select("set", "band", (F.col("common") >= F.col("least")).alias("keeps_common"),
                        F.greatest(F.lit(1), F.col("least") - F.col("common")).alias("need"))
    rows = rows.join(needs, ["set", "band"]).where((F.col("n_families") <= COMMON) | F.col("keeps_common"))
    need = rows.groupBy("band", "family").agg(F.min("need").alias("need"))
    rows = rows.select("signature", "band", "family").distinct()
    pairs = (rows.alias("x").join(rows.alias("y"), ["signature", "band"]).where("x.family < y.family")
             .groupBy("band", F.col("x.family").alias("a"), F.col("y.family").alias("b")).count())
    return (pairs.join(need.select("band", F.col("family").alias("a"), F.col("need").alias("need_a")), ["band", "a"])
            .join(need.select("band", F.col("family").alias("b"), F.col("need").alias("need_b")), ["band", "b"])
            .where("count >= need_a AND count >= need_b").select("a", "b").distinct())


# Keeps the numbers of a new step apart, for a set's number does not depend on their order.
_PLACES = mix(np.arange(1, 4, dtype=np.uint64))


@gives_memory_back
def _promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sets of each step that may be linked with one of the other side, from rows sorted by step.

    Steps with more than ``BLOCK`` of them on a side are split; all of them still meet.
    """
    step, sides = None, ([], [])

    def finish() -> pa.RecordBatch:
        found = []
        if sides[0] and sides[1]:
            hosts = sorted(sides[0], key=lambda row: row[1])
            numbers, sizes = (np.array([row[i] for row in hosts]) for i in (0, 1))
            marks = np.frombuffer(b"".join(row[2] for row in hosts), np.uint64).reshape(-1, OUTLINE)
            promise, visitors = np.zeros(len(marks), bool), []
            for number, size, other in sides[1]:
                # No set links with one of less than three quarters of its size.
                near = slice(*np.searchsorted(sizes, [-(-PERCENT * size // 100), 100 * size // PERCENT + 1]))
                differences = np.bitwise_count(marks[near] ^ np.frombuffer(other, np.uint64)).sum(axis=1, dtype=np.int64)
                may = ((100 + PERCENT) * differences <= (100 - PERCENT) * (sizes[near] + size)) & (numbers[near] != number)
                if may.any():
                    promise[near] |= may
                    visitors.append(number)
            hosts = numbers[promise].tolist()
            for i in range(0, len(hosts), BLOCK):
                for j in range(0, len(visitors), BLOCK):
                    part = set_number(np.array([step, i, j], np.int64).view(np.uint64) + _PLACES) if i or j else step
                    found += [(part, 0, number) for number in hosts[i:i + BLOCK]]
                    found += [(part, 1, number) for number in visitors[j:j + BLOCK]]
        return pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in found], kind) for i, kind in enumerate((pa.int64(), pa.int32(), pa.int64()))],
            ["step", "side", "set"])

    for batch in batches:
        for row_step, side, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if row_step != step:
                yield finish()
                step, sides = row_step, ([], [])
            sides[side].append(row)
    yield finish()


def promising(left: DataFrame, right: DataFrame, outlines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides of all steps without the sets that cannot be linked there.

    Linked sets differ in a seventh of their summed sizes at most, and every mark
    that only one of two outlines has is a difference, so no link is lost.  Texts
    that merely share a passage part here, before any text moves.
    """
    rows = left.withColumn("side", F.lit(0)).unionByName(right.withColumn("side", F.lit(1)))
    rows = rows.join(outlines, "set").select("step", "side", "set", "n_shingles", "outline")
    rows = saved(rows.repartition("step").sortWithinPartitions("step")
                 .mapInArrow(_promising, "step long, side int, set long"), "promising")
    return tuple(rows.where(F.col("side") == side).select("step", "set") for side in (0, 1))


def visits(members: DataFrame, pairs: DataFrame, sizes: DataFrame, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """Both sides of the steps that compare sets with whole families.

    A set visits its own family if links do not join it yet; of two neighbouring
    families, the sets of the smaller one visit the larger.  Visitors go in
    blocks from part to part of a family, so a part is sent once for each block
    of visitors, not for each of its neighbours.  What is sent grows with the product
    of two families over the size of a ``block``, which outlines allow to be larger.
    """
    for side in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("family").alias(side), F.col("size").alias(f"size_{side}")), side)
    a_visits = F.col("size_a") < F.col("size_b")
    hosts = pairs.select(F.when(a_visits, F.col("a")).otherwise(F.col("b")).alias("family"),
                         F.when(a_visits, F.col("b")).otherwise(F.col("a")).alias("host"))
    visitors = (members.select("family", "set").join(hosts, "family").select(F.col("host").alias("family"), "set")
                .unionByName(members.where("NOT joined").select("family", "set")))
    visitors = saved(visitors, "visitors")
    expected = visitors.groupBy("family").agg(F.ceil(F.count("*") / block).alias("blocks")) \
        .join(sizes, "family").select("family", "blocks", "parts")
    visitors = (visitors.join(expected, "family")
                .withColumn("block", F.pmod(F.xxhash64("set", F.lit("visitor")), F.col("blocks")))
                .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
                .withColumn("step", F.xxhash64("family", "part", "block")))
    hosted = visitors.select("family", "part", "step").distinct().join(members, ["family", "part"])
    return hosted.select("step", "set"), visitors.select("step", "set")


def similar_documents(docs: DataFrame) -> DataFrame:
    """Group documents that links of at least 75% shingle overlap connect.

    Words are runs of anything but ASCII white space, A-Z lower-cased; a text of
    one to four words is one shingle.  Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id reachable.  A null or empty text has no
    shingles and is linked with nothing, copies are linked, repeated rows each
    get a row, and a null id is reported but never names a component.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    documents = saved(texts.mapInArrow(_summaries, "doc_id long, n_shingles long, set long"), "shingle-sets")
    sets = documents.where("set <> 0").groupBy("set").agg(F.min("doc_id").alias("first_id"))

    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = saved(texts.select("text").mapInArrow(_signature_blocks(buckets), "bucket int, rows binary")
                .repartitionById(buckets, "bucket")
                .mapInArrow(_met, "signature long, set long, band short, shared int, centre long, "
                                  "centre_shared int"), "met")
    # Each set's parent is the smaller set that it shares most signatures with, if they are many
    # enough for relatives: a quarter of what a link needs, for a signature counts for one centre only.
    parents = (met.groupBy("set", "centre", "band")
               .agg(F.count("*").alias("n"), F.max(F.greatest("shared", "centre_shared")).alias("least"))
               .where("4 * n >= least").groupBy("set").agg(F.max(F.struct("n", "centre"))["centre"].alias("root")))
    everyone = met.select("set").unionByName(met.select(F.col("centre").alias("set"))).distinct()
    parents = saved(everyone.join(parents, "set", "left").select("set", F.coalesce("root", "set").alias("root")),
                    "parents")
    members = families(parents.withColumn("joined", F.lit(True))).select("set", F.col("root").alias("family"))
    pairs = saved(_neighbours(met, members), "neighbours")

    touched = (pairs.select(F.col("a").alias("family")).unionByName(pairs.select(F.col("b").alias("family")))
               .unionByName(members.where("set <> family").select("family")).distinct())
    wanted = members.join(touched, "family", "left_semi").join(sets, "set").select("set", "first_id")
    shingles = saved(texts.join(wanted, F.col("doc_id") == F.col("first_id")).dropDuplicates(["set"])
                  .select("set", "text").mapInArrow(
                      _outlined_texts, "set long, n_shingles long, outline binary, shingles binary"), "texts-met")
    outlines = shingles.drop("shingles")

    children = parents.where("set <> root")
    steps = children.join(children.groupBy("root").count(), "root").select(
        "set", "root", F.pmod(F.xxhash64("set"), F.ceil(F.col("count") / BLOCK)).alias("part"))
    steps = steps.withColumn("step", F.xxhash64("root", "part"))
    links = compare_blocks(steps.select("step", F.col("root").alias("set")).distinct(),
                           steps.select("step", "set"), shingles, "links-to-parents")

    joined = links.select(F.col("b").alias("set"), F.lit(True).alias("found")).distinct()
    members = families(parents.join(joined, "set", "left").select(
        "set", "root", (F.col("found").isNotNull() | (F.col("set") == F.col("root"))).alias("joined"))) \
        .withColumnRenamed("root", "family").join(touched, "family", "left_semi")
    sizes = members.groupBy("family").agg(F.ceil(F.count("*") / OUTLINES).alias("parts"), F.count("*").alias("size"))
    members = saved(members.join(sizes, "family")
                    .withColumn("part", F.pmod(F.xxhash64("set"), F.col("parts"))), "blocks")
    more = compare_blocks(*promising(*visits(members, pairs, sizes, OUTLINES), outlines), shingles, "links-left")

    named = links.unionByName(more)
    for side in ("a", "b"):
        named = named.join(sets.select(F.col("set").alias(side), F.col("first_id").alias(f"{side}_id")), side)
    roots = components(named.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))
    return (documents.join(sets, "set", "left")
            .join(roots, F.col("first_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "first_id", "doc_id").alias("component_id")))


def without_similar(docs: DataFrame) -> DataFrame:
    """One document of each group of similar ones, with all its columns.

    An id may be missing or name several texts, so rows go by a hash of id and
    text together; the smallest one of a group stays.  Fully repeated rows stay or
    go together.
    """
    row = F.xxhash64(docs["doc_id"], docs["text"])
    dropped = similar_documents(docs.select(row.alias("doc_id"), "text")).where("doc_id <> component_id") \
        .select(F.col("doc_id").alias("dropped_row")).distinct()
    return docs.join(dropped, row == dropped["dropped_row"], "left_anti")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of similar documents over the whole corpus."""
    return similar_documents(read_table(spark, root, "documents"))
