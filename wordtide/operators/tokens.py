"""From kept records to lines, token lists and the word stream every count groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.text import decode_utf8, lower_line, with_leading_empty, word_runs
from wordtide.operators.records import kept_records


def normalize_lines(records: DataFrame) -> DataFrame:
    """One lower-cased line per kept record."""
    return kept_records(records).select(
        "partition", "offset", lower_line(decode_utf8("value")).alias("line"))


def add_tokens(df: DataFrame, line: str = "line", out: str = "tokens",
               keep_empty: bool = True) -> DataFrame:
    """Add the token list of ``line``.

    The word runs are materialized in their own projection so the regex runs
    once per line; the optimizer does not merge projections that would repeat
    an expensive expression.
    """
    with_runs = df.withColumn("_runs", word_runs(line))
    tokens = with_leading_empty(line, "_runs") if keep_empty else F.col("_runs")
    return with_runs.withColumn(out, tokens).drop("_runs")


def split_lines(records: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Token list of every kept record."""
    return add_tokens(normalize_lines(records), keep_empty=keep_empty) \
        .select("partition", "offset", "tokens")


def line_tokens(records: DataFrame, *columns: str) -> DataFrame:
    """Kept records with their token list and time ``ts``, plus the named record columns."""
    kept = kept_records(records, *columns)
    lines = kept.select("partition", "offset", *[c for c in columns if c not in ("partition", "offset")],
                        F.col("timestamp").alias("ts"),
                        lower_line(decode_utf8("value")).alias("line"))
    return add_tokens(lines).drop("line")


def tokenize(records: DataFrame, *columns: str) -> DataFrame:
    """One row per token occurrence: partition, offset, position, word, ts (plus ``columns``).

    Repeats in a line give several rows; records without tokens give none.
    """
    lt = line_tokens(records, *columns)
    carry = [c for c in lt.columns if c != "tokens"]
    return explode_tokens(lt, carry, with_position=True) \
        .select("partition", "offset", "position", "word", "ts",
                *[c for c in carry if c not in ("partition", "offset", "ts")])


def explode_tokens(df: DataFrame, carry: list[str], tokens: str = "tokens",
                   with_position: bool = False) -> DataFrame:
    """One row per token.

    The outer form is used on purpose: for an inner explode the optimizer
    infers a ``size(tokens) > 0`` filter and pushes it below the projection
    that computes the tokens, which would run the word regex twice per line.
    Lines without tokens give one null row here, removed right after.
    """
    if with_position:
        out = df.select(*carry, F.posexplode_outer(tokens).alias("position", "word"))
    else:
        out = df.select(*carry, F.explode_outer(tokens).alias("word"))
    return out.where(F.col("word").isNotNull())


def words(records: DataFrame) -> DataFrame:
    """The word stream reduced to what counts need: word and ts."""
    return explode_tokens(line_tokens(records), ["ts"]).select("word", "ts")
