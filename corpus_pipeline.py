"""Prepare a corpus for language-model training, stage by stage.

Each stage reads what the one before it kept.  ``run`` applies all of them to the
table ``documents`` of a folder and writes every result to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.llm.copies import without_exact_copies
from wordtide.llm.mixing import mixed_documents
from wordtide.llm.overlap import without_similar
from wordtide.llm.pieces import encode_corpus
from wordtide.llm.tables import read_table, saved
from wordtide.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity machine, trained on the folder's labels, lets pass."""
    return without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of exact copies."""
    return without_exact_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_similar(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source weights take them."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return encode_corpus(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_similar),
    ("source mix", mix),
    ("token pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
