"""Short codes for vectors: each part of a vector becomes the number of the nearest codebook entry.

The nearest entry is found by equal-average search.  Two parts whose sums differ
by ``g`` are at least ``g * g / dimension`` apart, so a search that starts at the
entries with a like sum and goes outward can stop early, without losing a tie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.tables import read_table, saved
from wordtide.llm.vectors import DIMENSIONS, TOTALS, add_up, as_integers, as_totals, means_or, sums_by, whole_vectors

PARTS = 16
ENTRIES = 64
ROUNDS = 2


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each part's nearest entry (ties: the smaller) and the squared distance to it."""
    by_sum = np.argsort(book.sum(1), kind="stable")
    sums, own = book.sum(1)[by_sum], parts.sum(1)
    above = np.searchsorted(sums, own)
    best = np.full(len(parts), np.iinfo(np.int64).max)
    found = np.full(len(parts), len(book))
    sides = [(np.arange(len(parts)), above, 1), (np.arange(len(parts)), above - 1, -1)]
    while any(len(rows) for rows, _, _ in sides):
        for i, (rows, place, step) in enumerate(sides):
            inside = (place >= 0) & (place < len(book))
            rows, place = rows[inside], place[inside]
            near = (sums[place] - own[rows]) ** 2 / parts.shape[1] <= best[rows]
            rows, place = rows[near], place[near]
            entry = by_sum[place]
            distance = ((parts[rows] - book[entry]) ** 2).sum(1)
            better = (distance < best[rows]) | ((distance == best[rows]) & (entry < found[rows]))
            best[rows[better]], found[rows[better]] = distance[better], entry[better]
            sides[i] = (rows, place + step, step)
    return found, best


def train_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                    dimensions: int = DIMENSIONS) -> np.ndarray:
    """Codebooks of shape (part, entry, component), learned from all rows of ``vectors``.

    They start as the parts of the vectors with the smallest ids.  Each round
    sends a fixed number of sums to the driver.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").collect()
    start = as_integers(pa.array([row[0] for row in first], pa.list_(pa.float64())), dimensions)
    books = start.reshape(len(first), parts, dimensions // parts).transpose(1, 0, 2)
    for _ in range(rounds if len(first) else 0):
        shared = vectors.sparkSession.sparkContext.broadcast(books)  # of fixed size

        def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((*shared.value.shape[:2], shared.value.shape[2] + 1), np.int64)
            for batch in batches:
                cut = as_integers(batch.column(0), dimensions).reshape(batch.num_rows, parts, -1)
                for i, book in enumerate(shared.value):
                    sums[i] += sums_by(nearest_entries(cut[:, i], book)[0], cut[:, i], len(book))
            yield as_totals(sums)

        sums = add_up(vectors.select("embedding").mapInArrow(total, TOTALS),
                      (*books.shape[:2], books.shape[2] + 1))
        books = means_or(sums, books)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Code (two hex digits for each part) and squared ``error`` of every vector: ``vec_id``, ``label``, ``code``, ``error``."""
    shared = vectors.sparkSession.sparkContext.broadcast(books)  # of fixed size
    parts, _, width = books.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = as_integers(batch.column(2), parts * width).reshape(batch.num_rows, parts, width)
            found = [nearest_entries(cut[:, i], book) for i, book in enumerate(shared.value)]
            digits = np.stack([entry for entry, _ in found], 1).astype(np.uint8).tobytes().hex()
            codes = [digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(codes, pa.string()),
                 pa.array(sum(distance for _, distance in found))], ["vec_id", "label", "code", "error"])

    return vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), "embedding") \
        .mapInArrow(encode, "vec_id long, label int, code string, error long")


def codebook_digest(books: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()


def compress_vectors(rows: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Compress the column ``embedding`` of ``rows`` (``vec_id``, ``label``, ``embedding``).

    Returns ``vec_id``, ``code``, ``error``, ``label_error`` (the error of all
    vectors with the same label; null labels count as one) and
    ``codebooks_sha256``.  Rows with a null vector, another number of components,
    or a null or non-finite one are left out.  Repeated rows each get a row; rows
    without an id come last when the codebooks start.  Fewer vectors than entries
    give smaller codebooks, an empty table gives no rows, other columns are ignored.
    """
    vectors = whole_vectors(rows, dimensions)
    books = train_codebooks(vectors, dimensions=dimensions)
    coded = saved(encode_vectors(vectors, books), "vector-codes")
    # Written first, so that Spark knows its size when it plans the join.
    by_label = saved(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")),
                     "label-errors")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of every embedding of the corpus."""
    return compress_vectors(read_table(spark, root, "embeddings"))
