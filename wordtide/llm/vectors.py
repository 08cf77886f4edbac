"""What the operators on embedding vectors share: which rows count, and exact integer sums."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 64
SCALE = 256                   # a component x becomes the integer floor(SCALE * x)
LARGEST = 1 << 26             # integers up to this size keep all squared distances exact in 64 bits
TOTALS = "slot int, total long"


def whole_vectors(rows: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """The rows whose ``embedding`` has ``dimensions`` components, none null, NaN or infinite."""
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where((F.size("embedding") == dimensions) & ~broken)


def as_integers(embeddings: pa.Array, dimensions: int = DIMENSIONS) -> np.ndarray:
    """A column of whole vectors as an integer matrix; components too large for exact sums raise an error."""
    scaled = np.floor(embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if np.abs(scaled).max(initial=0) > LARGEST:
        raise ValueError(f"a vector component is larger than {LARGEST / SCALE:g}")
    return scaled.astype(np.int64).reshape(-1, dimensions)


def sums_by(groups: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum and, in a last column, number of the rows of ``values`` in each of ``size`` groups."""
    out = np.zeros((size, values.shape[1] + 1), np.int64)
    if len(groups):
        order = np.argsort(groups, kind="stable")
        ordered = groups[order]
        first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        out[ordered[first], :-1] = np.add.reduceat(values[order], first, axis=0)
        out[ordered[first], -1] = np.diff(np.r_[first, len(ordered)])
    return out


def as_totals(sums: np.ndarray) -> pa.RecordBatch:
    """One task's sums as rows that Spark adds up."""
    flat = sums.reshape(-1)
    return pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat)],
                                      ["slot", "total"])


def add_up(totals: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """The sums of all tasks; their number is fixed by ``shape``, not by the input."""
    out = np.zeros(int(np.prod(shape)), np.int64)
    for slot, total in totals.groupBy("slot").agg(F.sum("total")).collect():
        out[slot] = total
    return out.reshape(shape)


def means_or(sums: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Componentwise floor of the mean of each group; a group without rows keeps its earlier value."""
    count = sums[..., -1:]
    return np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), earlier)
