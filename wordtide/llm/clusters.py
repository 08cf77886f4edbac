"""Clusters of vectors around centroids, exact and with few distances computed.

Every vector remembers its nearest and second-nearest centroid and bounds of both
distances.  While the bounds tell them apart, nothing is computed.  Otherwise the
search starts from the closer of the two and looks only at its neighbours, in
order of distance, inside a ball that shrinks as closer ones turn up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.tables import read_table, saved
from wordtide.llm.vectors import DIMENSIONS, add_up, as_integers, as_totals, means_or, sums_by, whole_vectors

CLUSTERS = 40
ROUNDS = 5
SEED = "2"                    # start of the hashed text that picks the first centroids
ROUNDING = 1e-9               # bounds are widened by this share, so rounding never hides a centroid
# What a round writes: the vectors with what they remember, and the sums for the next centroids.
SCHEMA = ("vec_id long, vector binary, near int, second int, upper double, lower double, distance long, "
          "slot int, total long")
COLUMNS = {"vec_id": pa.int64(), "vector": pa.binary(), "near": pa.int32(), "second": pa.int32(),
           "upper": pa.float64(), "lower": pa.float64(), "distance": pa.int64(), "slot": pa.int32(),
           "total": pa.int64()}
RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(-1)


@dataclass
class Centroids:
    """Centroids with their sorted neighbours and how far each moved in the last round."""

    places: np.ndarray
    moved: np.ndarray

    def __post_init__(self) -> None:
        between = np.sqrt(squared(self.places[:, None], self.places[None]))
        self.neighbours = np.argsort(between, axis=1, kind="stable")
        self.gaps = np.take_along_axis(between, self.neighbours, 1)
        # The farthest move of any other centroid, for each one.
        others = np.where(np.eye(len(self.places), dtype=bool), 0, self.moved)
        self.others_moved = others.max(1, initial=0)

    def search(self, vectors: np.ndarray, near: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
        """Nearest (ties: the smaller number) and second-nearest centroid with their squared distances."""
        best, runner = squared(vectors, self.places[near]), squared(vectors, self.places[second])
        swap = (runner < best) | ((runner == best) & (second < near))
        near, second = np.where(swap, second, near), np.where(swap, near, second)
        best, runner = np.where(swap, runner, best), np.where(swap, best, runner)
        if len(self.places) == 1:
            return near, second, best, np.full(len(vectors), np.iinfo(np.int64).max)
        centre, other, reach = near.copy(), second.copy(), np.sqrt(best)
        rows = np.arange(len(vectors))
        for rank in range(len(self.places)):
            # Farther neighbours are out of reach too, so a row that leaves stays out.
            rows = rows[self.gaps[centre[rows], rank] <= (reach[rows] + np.sqrt(runner[rows])) * (1 + ROUNDING)]
            if not len(rows):
                break
            tried = self.neighbours[centre[rows], rank]
            new = (tried != centre[rows]) & (tried != other[rows])
            at, tried = rows[new], tried[new]
            distance = squared(vectors[at], self.places[tried])
            first = (distance < best[at]) | ((distance == best[at]) & (tried < near[at]))
            next_best = ~first & (distance < runner[at])
            won, lost = at[first], at[next_best]
            runner[won], second[won] = best[won], near[won]
            best[won], near[won] = distance[first], tried[first]
            runner[lost], second[lost] = distance[next_best], tried[next_best]
        return near, second, best, runner

    def assign(self, vectors: np.ndarray, near: np.ndarray, second: np.ndarray, upper: np.ndarray,
               lower: np.ndarray) -> tuple[np.ndarray, ...]:
        """What the vectors remember after the centroids moved: near, second, upper, lower."""
        near, second = near.copy(), second.copy()
        upper, lower = upper + self.moved[near], lower - self.others_moved[near]
        doubtful = np.flatnonzero(upper * (1 + ROUNDING) >= lower)
        upper[doubtful] = np.sqrt(squared(vectors[doubtful], self.places[near[doubtful]]))
        doubtful = doubtful[upper[doubtful] * (1 + ROUNDING) >= lower[doubtful]]
        near[doubtful], second[doubtful], best, runner = self.search(
            vectors[doubtful], near[doubtful], second[doubtful])
        upper[doubtful], lower[doubtful] = np.sqrt(best), np.sqrt(runner)
        return near, second, upper, lower


def first_centroids(vectors: DataFrame, clusters: int, seed: str, dimensions: int) -> np.ndarray:
    """The vectors whose ids, behind the seed, have the smallest hashes."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.select(draw.alias("draw"), "embedding") \
        .orderBy(F.col("draw").asc_nulls_last(), "embedding").limit(clusters).collect()
    return as_integers(pa.array([row["embedding"] for row in rows], pa.list_(pa.float64())), dimensions)


def record_batch(rows: int, **columns: pa.Array) -> pa.RecordBatch:
    """``rows`` rows of a round's table; columns not given are null."""
    return pa.RecordBatch.from_arrays([columns.get(name, pa.nulls(rows, kind)) for name, kind in COLUMNS.items()],
                                      list(COLUMNS))


def packed(vectors: np.ndarray) -> pa.Array:
    width = vectors.shape[1] * 4
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(vectors),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(vectors.astype("<i4"))])


def unpacked(column: pa.Array, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").astype(np.int64).reshape(-1, dimensions)


def unassigned(vectors: DataFrame, clusters: int, dimensions: int) -> DataFrame:
    """The vectors as integers, remembering nothing yet: any centroid may be the nearest."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            yield record_batch(n, vec_id=batch.column(0), vector=packed(as_integers(batch.column(1), dimensions)),
                               near=pa.array(np.zeros(n, np.int32)),
                               second=pa.array(np.full(n, min(1, clusters - 1), np.int32)),
                               upper=pa.array(np.full(n, np.inf)), lower=pa.array(np.zeros(n)))

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(convert, SCHEMA)


def assign_all(rows: DataFrame, centroids: Centroids) -> DataFrame:
    """Assign every vector anew; each task adds its sums for the next centroids as rows with a ``slot``."""
    shared = rows.sparkSession.sparkContext.broadcast(centroids)  # of fixed size
    clusters, dimensions = centroids.places.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((clusters, dimensions + 1), np.int64)
        for batch in batches:
            vectors = unpacked(batch["vector"], dimensions)
            near, second, upper, lower = shared.value.assign(
                vectors, *(batch[name].to_numpy() for name in ("near", "second", "upper", "lower")))
            sums += sums_by(near, vectors, clusters)
            yield record_batch(
                batch.num_rows, vec_id=batch["vec_id"], vector=batch["vector"], near=pa.array(near, pa.int32()),
                second=pa.array(second, pa.int32()), upper=pa.array(upper), lower=pa.array(lower),
                distance=pa.array(squared(vectors, shared.value.places[near])))
        totals = as_totals(sums)
        yield record_batch(totals.num_rows, slot=totals["slot"], total=totals["total"])

    return rows.mapInArrow(assign, SCHEMA)


def cluster_vectors(rows: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: str = SEED,
                    dimensions: int = DIMENSIONS) -> DataFrame:
    """Cluster the column ``embedding`` of ``rows`` (``vec_id``, ``embedding``) around moving centroids.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, to its centroid),
    ``cluster_inertia`` and ``inertia`` (distances summed over its cluster and
    over all vectors) and ``centroid_sha256``.  Every round's table is written to
    the shared folder: a lost executor costs one round at most.  Rows with a null
    vector, another number of components, or a null or non-finite one are left
    out.  Repeated rows each get a row; rows without an id never start a cluster
    while others can.  Fewer vectors than clusters give fewer clusters, an empty
    table gives no rows, other columns are ignored.
    """
    vectors = whole_vectors(rows, dimensions)
    places = first_centroids(vectors, clusters, seed, dimensions)
    if not len(places):
        return rows.sparkSession.createDataFrame([], RESULT)
    remembered, moved = unassigned(vectors, len(places), dimensions), np.zeros(len(places))
    for last in [False] * rounds + [True]:
        table = saved(assign_all(remembered, Centroids(places, moved)), "clustered-vectors")
        remembered = table.where("slot IS NULL")
        if not last:
            earlier = places
            places = means_or(add_up(table.where("slot IS NOT NULL"), (len(places), dimensions + 1)), earlier)
            moved = np.sqrt(squared(places, earlier))
    inertia = {row["near"]: row["sum"] for row in  # one row for each cluster
               remembered.groupBy("near").agg(F.sum("distance").alias("sum")).collect()}
    facts = [(i, inertia.get(i, 0), hashlib.sha256(",".join(map(str, place)).encode()).hexdigest())
             for i, place in enumerate(places.tolist())]
    by_cluster = rows.sparkSession.createDataFrame(
        facts, "cluster int, cluster_inertia long, centroid_sha256 string")
    return (remembered.select("vec_id", F.col("near").alias("cluster"), "distance")
            .join(F.broadcast(by_cluster), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia",
                    F.lit(sum(inertia.values())).cast("long").alias("inertia"), "centroid_sha256"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of every embedding of the corpus."""
    return cluster_vectors(read_table(spark, root, "embeddings"))
