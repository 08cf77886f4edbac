"""Inputs and column expressions that the corpus operators share."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.session import new_folder, prepare

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below the folder ``root``."""
    return prepare(spark).read.parquet(f"{root}/{name}.parquet")


def saved(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` once to a new table in the shared folder and read it from there.

    Cuts the lineage: whatever is lost later, the rows are not computed again.
    """
    folder = new_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; ``lower`` does just that where a text is pure ASCII, and faster."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)) \
        .otherwise(F.translate(text, UPPER, UPPER.lower()))


def unit_draw(*keys: Column) -> Column:
    """A repeatable uniform draw in (0, 1) that depends only on the keys."""
    return (F.xxhash64(*keys).bitwiseAND(F.lit((1 << 52) - 1)) + F.lit(0.5)) / F.lit(float(1 << 52))


def gives_memory_back(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """Return freed memory to the system when a task ends.

    Python workers live on between stages; what they keep would add up from one
    stage to the next.
    """
    @wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)     # where the C library has it
        if trim is not None:
            trim(0)

    return run
