"""Exact copies found by progressive refinement: length, then start, then whole text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.tables import ascii_lower, read_table, saved, text_or_empty

# Characters of the text that the second refinement hashes.
PREFIX_CHARS = 64


def _still_grouped(keys: DataFrame, *columns: str) -> DataFrame:
    """The rows of ``keys`` that share ``columns`` with at least one other row."""
    shared = keys.groupBy(*columns).agg(F.count("*").alias("rows_alike")).where("rows_alike > 1")
    return keys.join(shared.select(*columns), list(columns), "left_semi")


def exact_copies(docs: DataFrame) -> DataFrame:
    """Decide for every document whether it stays among its exact copies.

    Texts are equal when identical after lower-casing A-Z; null counts as the
    empty text.  Rows alone in their length leave first, then rows alone in
    length and hashed start; only what is left is grouped by the digest of the
    whole text.  Each refinement moves narrow keys, never texts, and counts
    combine before the shuffle, so a large group of copies stays cheap.

    Returns ``doc_id``, ``keep_id`` (largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256``.  Repeated rows of the staying id are all
    marked kept; a null id stays only where its whole group has none.  An empty
    table gives an empty result; other columns are ignored.
    """
    text = ascii_lower(text_or_empty())
    # One pass over the texts serves every refinement.
    keys = saved(docs.select(
        "doc_id",
        F.octet_length(text).alias("size"),
        F.xxhash64(F.substring(text, 1, PREFIX_CHARS)).alias("start"),
        F.sha2(text, 256).alias("text_sha256"),
    ), "copy-keys")
    same_start = _still_grouped(_still_grouped(keys, "size"), "size", "start")
    groups = (same_start.groupBy("size", "start", "text_sha256")
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1"))
    decided = keys.join(groups, ["size", "start", "text_sha256"], "left")
    # A row outside every group is its own; a null keep_id inside a group stays null.
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return decided.select(
        "doc_id", keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256")


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """One document of each text, with all its columns.

    An id may be missing or name several texts, so a row goes by its id and text
    together.  Of rows alike in both, any one stays.
    """
    decided = exact_copies(docs)
    digest = F.sha2(ascii_lower(F.coalesce(docs["text"], F.lit(""))), 256)

    def join(rows: DataFrame, how: str) -> DataFrame:
        return docs.join(rows, docs["doc_id"].eqNullSafe(rows["doc_id"]) & (digest == rows["text_sha256"]), how)

    gone = decided.where(~F.col("kept")).select("doc_id", "text_sha256")
    repeated = decided.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1").drop("count")
    if repeated.isEmpty():
        return join(gone, "left_anti")
    one_each = join(repeated, "left_semi").withColumn("of_text", digest).dropDuplicates(["doc_id", "of_text"])
    return join(gone.unionByName(repeated), "left_anti").unionByName(one_each.select(*docs.columns))


def exact_copy_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the corpus with the copy that represents it."""
    return exact_copies(read_table(spark, root, "documents"))


EXACT_COPIES_SQL = """
WITH t AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                           'abcdefghijklmnopqrstuvwxyz') AS body
  FROM documents)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, sha256(body) AS text_sha256
FROM t WINDOW g AS (PARTITION BY body)
"""
