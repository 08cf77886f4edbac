"""Document quality learned without labels.

Simple heuristics vote on every document or abstain.  Expectation maximisation
estimates from their agreement how far each can be trusted, and the resulting
beliefs train a linear scorer on hashed pairs of characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.tables import read_table, text_or_empty
from wordtide.llm.words import word_hashes

GOOD, BAD, ABSTAIN = 1, 0, 2
FEATURES = 1024             # hashed pairs of bytes
TRAINING_DOCS = 4000        # different texts that the scorer learns from; votes are counted over all
GOOD_FROM = 0.5

# Measures of a text, with limits: up to the first it is good, from the second on bad; None never votes so.
LABELLERS: dict[str, tuple[float | None, float | None]] = {
    "symbols": (0.045, 0.08),         # characters that are neither letters, digits, spaces nor .,
    "capitals": (0.04, 0.15),         # capitals among all characters
    "digits": (None, 0.15),           # digits among all characters
    "repetition": (0.45, 0.7),        # words that are repeats, among all words
    "commonest": (0.15, 0.3),         # share of the commonest word, in texts of 20 words or more
    "word_length": (7.5, 12.0),       # bytes for each word, white space included
    "unpunctuated": (0.95, 0.995),    # words without a full stop or comma after them
}


def measures(texts: list[bytes]) -> np.ndarray:
    """The measures of every text, in the order of ``LABELLERS``."""
    words, bounds = word_hashes(texts)
    rows = np.zeros((len(texts), len(LABELLERS)))
    for row, text, begin, end in zip(rows, texts, bounds[:-1], bounds[1:]):
        count = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        size, n = max(1, len(text)), max(1, end - begin)
        times = np.unique(words[begin:end], return_counts=True)[1] if end > begin else np.ones(1)
        stops = count[[44, 46]].sum()
        capitals, digits = count[65:91].sum(), count[48:58].sum()
        plain = capitals + digits + stops + count[97:123].sum() + count[9:14].sum() + count[32] + count[128:].sum()
        row[:] = (1 - plain / size, capitals / size, digits / size, 1 - len(times) / n,
                  times.max() / n if n >= 20 else 0.0, size / n, 1 - min(n, stops) / n)
    return rows


def votes(rows: np.ndarray) -> np.ndarray:
    """What each labeller says of each text: good, bad or nothing."""
    out = np.full(rows.shape, ABSTAIN)
    for i, (good, bad) in enumerate(LABELLERS.values()):
        if good is not None:
            out[rows[:, i] <= good, i] = GOOD
        if bad is not None:
            out[rows[:, i] >= bad, i] = BAD
    return out


def pattern(voted: np.ndarray) -> np.ndarray:
    """One number for all votes on a text."""
    return voted @ 3 ** np.arange(voted.shape[1])


def beliefs(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> Callable[[np.ndarray], np.ndarray]:
    """Probability of good quality for vote patterns, from how often each pattern occurs.

    Alternates between estimating every labeller's accuracy and the quality that
    the votes then speak for.  Starts from labellers that are mostly right.
    """
    width = len(LABELLERS)
    voted = patterns[:, None] // 3 ** np.arange(width) % 3
    rates = np.full((width, 2, 3), 0.2)      # labeller, true quality, vote
    rates[:, [0, 1], [0, 1]] = 0.6
    share = np.array([0.3, 0.7])

    def posterior(v: np.ndarray) -> np.ndarray:
        odds = np.log(share[1] / share[0]) + np.log(
            rates[np.arange(width), 1, v] / rates[np.arange(width), 0, v]).sum(axis=1)
        return 1 / (1 + np.exp(-odds))

    for _ in range(rounds if len(patterns) else 0):
        good = posterior(voted)
        for quality, weight in ((1, good * counts), (0, (1 - good) * counts)):
            for vote in range(3):
                rates[:, quality, vote] = ((voted == vote) * weight[:, None]).sum(axis=0) + 1
            share[quality] = weight.sum() + 1
        rates /= rates.sum(axis=2, keepdims=True)
        share /= share.sum()
    return lambda p: posterior(p[:, None] // 3 ** np.arange(width) % 3)


def hashed_pairs(texts: list[bytes]) -> np.ndarray:
    """Root frequencies of hashed pairs of neighbouring bytes, and a constant."""
    rows = np.ones((len(texts), FEATURES + 1))
    for row, text in zip(rows, texts):
        data = np.frombuffer(text, np.uint8).astype(np.int64)
        pairs = np.bincount((data[:-1] * 257 + data[1:]) * 40503 % 65521 % FEATURES, minlength=FEATURES) \
            if len(data) > 1 else np.zeros(FEATURES)
        row[:FEATURES] = np.sqrt(pairs / max(1, pairs.sum()))
    return rows


def fit_scorer(rows: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression on soft labels."""
    weights = np.zeros(rows.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        step = np.linalg.solve(rows.T @ (rows * (p * (1 - p) + 1e-3)[:, None]) + np.eye(len(weights)),
                               rows.T @ (good - p) - weights)
        weights = weights + step
    return weights


def training_texts(texts: DataFrame) -> list[bytes]:
    """A repeatable random sample of different texts (binary ``text``), however often each occurs."""
    drawn = texts.select(F.xxhash64("text").alias("draw"), "text")
    last = drawn.select("draw").distinct().orderBy("draw").limit(TRAINING_DOCS).agg(F.max("draw")).head()[0]
    sample = drawn.where(F.col("draw") <= F.lit(last)).groupBy("draw").agg(F.min("text").alias("text"))
    return [bytes(r["text"]) for r in sample.orderBy("draw").collect()]


def score_quality(docs: DataFrame) -> DataFrame:
    """Quality of every text: ``doc_id``, ``quality`` (0 to 1) and ``kept`` (0.5 or more).

    A null text is empty.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().cast("binary").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                found, n = np.unique(pattern(votes(measures(batch.column(0).slice(start, 500).to_pylist()))),
                                     return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["pattern", "n"])

    # At most 3^7 rows, whatever the size of the corpus.
    patterns = texts.select("text").mapInArrow(count, "pattern long, n long").groupBy("pattern").sum("n").collect()
    believe = beliefs(np.array([r[0] for r in patterns], np.int64), np.array([r[1] for r in patterns], float))

    sample = training_texts(texts)
    weights = fit_scorer(hashed_pairs(sample), believe(pattern(votes(measures(sample))))) \
        if sample else np.zeros(FEATURES + 1)
    shared = spark.sparkContext.broadcast(weights)  # of fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                quality = 1 / (1 + np.exp(-hashed_pairs(part.column(1).to_pylist()) @ shared.value))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(quality)], ["doc_id", "quality"])

    return texts.mapInArrow(score, "doc_id long, quality double").select(
        "doc_id", "quality", (F.col("quality") >= GOOD_FROM).alias("kept"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document of the corpus."""
    return score_quality(read_table(spark, root, "documents"))
