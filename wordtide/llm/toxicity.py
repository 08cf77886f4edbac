"""Toxicity of documents, by a support vector machine on a subsequence string kernel.

Two words are alike when they share subsequences of four characters; a character
in between only weakens a match, so insults with gaps or inserted characters stay
close to the plain ones.  Labelled documents say which word starts mark toxic
text; their words train the machine, and the strongest words of a document
decide its score.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.tables import gives_memory_back, read_table, text_or_empty, unit_draw
from wordtide.llm.words import shingle_sets

# Bounds of the sample that training reads; scoring covers every row.
TOXIC_SAMPLE, CLEAN_SAMPLE = 1200, 2400
REPEATS = 4                   # training looks at no more occurrences of a word in a document
# Scoring holds this many texts and distinct words at a time.
TEXTS_AT_ONCE, WORDS_AT_ONCE = 256, 5000
TOXIC_FROM = 0.7              # score from which a document counts as toxic
LANDMARKS = 128
TRAINING_WORDS = 3000         # of each class, at most
GAP_DECAY, START_DECAY = 0.6, 0.8
SHORT_WORD_DAMPING = 1.0
LETTERS = 32                  # 0 starts a word, 1-26 are a-z, the rest share 27-31
# Offsets of the later characters of a subsequence; at most one character is skipped.
_STEPS = [(1, 2, 3), (1, 2, 4), (1, 3, 4), (2, 3, 4)]
SUBSEQUENCES = LETTERS ** 4
START_LENGTHS = (3, 4, 5, 6, 7)
STRONGEST = 3                 # words of a document that its score looks at
_PUNCTUATION = np.array([chr(i) in string.punctuation for i in range(128)])
_SPACED = re.compile(r"(?<!\S)\S(?: \S){3,}(?!\S)")


def words_of(text: str) -> list[str]:
    """Lower-case words; letters written apart (``i d i o t``) are joined."""
    return _SPACED.sub(lambda m: m[0].replace(" ", ""), text.lower()).split()


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, subsequence number and weight of every short subsequence.

    Punctuation is passed over.  The weights of a long word have norm 1; a short
    word, which many longer ones contain, has less.
    """
    codes = np.frombuffer("".join(["^" + w for w in words]).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(lengths) - lengths
    kept = ~_PUNCTUATION[np.minimum(codes, 127)]
    kept[starts] = True
    word = np.repeat(np.arange(len(words)), lengths)[kept]
    letter = np.where((codes >= 97) & (codes <= 122), codes - 96, 27 + codes % 5).astype(np.int64)
    letter[starts] = 0
    letter = letter[kept]
    place = np.arange(len(word)) - np.flatnonzero(np.r_[True, word[1:] != word[:-1]])[word]
    found = []
    for second, third, fourth in _STEPS:
        i = np.flatnonzero(word[:-fourth] == word[fourth:]) if len(word) > fourth else np.zeros(0, int)
        number = letter[i]
        for step in (second, third, fourth):
            number = number * LETTERS + letter[i + step]
        found.append((word[i], number, GAP_DECAY ** (fourth - 3) * START_DECAY ** np.minimum(place[i], 60)))
    of, number, weight = (np.concatenate(x) for x in zip(*found))
    norm = np.sqrt(np.bincount(of, weight ** 2, len(words)) + SHORT_WORD_DAMPING)
    return of, number, weight / norm[of]


def kernel_rows(words: list[str], numbers: np.ndarray) -> np.ndarray:
    """The weights of some subsequences, one row per word: products of rows are kernel values."""
    of, number, weight = subsequences(words)
    column = np.minimum(np.searchsorted(numbers, number), len(numbers) - 1)
    known = numbers[column] == number
    cells = np.bincount(of[known] * len(numbers) + column[known], weight[known], len(words) * len(numbers))
    return cells.reshape(len(words), len(numbers)).astype(np.float32)


@dataclass
class ToxicityModel:
    """What the machine learned: a weight for each subsequence, a bias, and the document scale."""

    weights: np.ndarray
    bias: float
    scale: np.ndarray

    def word_margins(self, words: list[str]) -> np.ndarray:
        of, number, weight = subsequences(words)
        return np.bincount(of, weight * self.weights[number], len(words)) + self.bias

    def strongest(self, found: list[list[str]]) -> np.ndarray:
        """Margins of the strongest words of every document, falling; missing words count as harmless."""
        coded = pa.array([w for words in found for w in words], pa.string()).dictionary_encode()
        known = coded.dictionary.to_pylist()
        margins = np.concatenate([np.zeros(0), *(self.word_margins(known[i:i + WORDS_AT_ONCE])
                                                 for i in range(0, len(known), WORDS_AT_ONCE))])
        each = np.clip(margins, -1, 1)[coded.indices.to_numpy()]
        out, start = np.full((len(found), STRONGEST), -1.0), 0
        for row, words in enumerate(found):
            own = each[start:start + len(words)]
            start += len(words)
            top = np.sort(own[np.argpartition(own, -STRONGEST)[-STRONGEST:]] if len(own) > STRONGEST else own)
            out[row, :len(top)] = top[::-1]
        return out

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.strongest([words_of(t) for t in texts]) @ self.scale[:-1] + self.scale[-1])))


def without_near_copies(least: list[list[int]]) -> list[int]:
    """Positions of documents that share none of their least shingle hashes with an earlier one.

    Copies would make every word of a toxic text look telling.
    """
    seen, kept = set(), []
    for i, hashes in enumerate(least):
        if seen.isdisjoint(hashes):
            kept.append(i)
        seen.update(hashes)
    return kept


def telling_starts(documents: list[list[str]], toxic: np.ndarray) -> set[str]:
    """Starts of words that toxic documents hold far more often than clean ones."""
    sums, squares = (Counter(), Counter()), (Counter(), Counter())
    for words, label in zip(documents, toxic.tolist()):
        starts = Counter(w[:n] for w in words for n in START_LENGTHS if len(w) >= n)
        for start, n in starts.items():
            n = min(n, REPEATS)
            sums[label][start] += n
            squares[label][start] += n * n
    many, few = max(1, int(toxic.sum())), max(1, int((~toxic.astype(bool)).sum()))
    telling = set()
    for start, total in sums[1].items():
        mean, other = total / many, sums[0][start] / few
        spread = squares[1][start] / many ** 2 + (squares[0][start] + 1) / few ** 2
        if (mean - other) / spread ** 0.5 > 3 and mean > 8 * other:
            telling.add(start)
    # "stu" says no more than "stupid" when nearly all its words go on like that.
    vague = {start[:-1] for start in telling if sums[1][start] >= 0.7 * sums[1][start[:-1]]}
    return telling - vague


def squared_hinge(rows: np.ndarray, labels: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by Newton steps."""
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        active = labels * (rows @ weights) < 1
        part, c = rows[active], cost[active]
        new = np.linalg.solve(part.T @ (part * c[:, None]) + np.eye(rows.shape[1]), part.T @ (c * labels[active]))
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights


def train(documents: list[list[str]], toxic: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Fit the machine on the words of labelled documents; without both labels every score is low."""
    rng = np.random.default_rng(seed)
    telling = telling_starts(documents, toxic)
    kind = lambda w: next((w[:n] for n in START_LENGTHS if w[:n] in telling), "")
    kinds, harmless = {}, Counter()
    for words, label in zip(documents, toxic.tolist()):
        for w in set(words):
            if not kind(w):
                harmless[w] += 1 - label
            elif label:
                kinds.setdefault(kind(w), set()).add(w)
    if not kinds or not harmless:
        return ToxicityModel(np.zeros(SUBSEQUENCES), -1.0, np.array([0.0] * STRONGEST + [-3.0]))

    def pick(words, size: int) -> list[str]:
        words = sorted(words)
        return [words[i] for i in np.sort(rng.permutation(len(words))[:size])]

    # Every kind of insult has the same say, however many words it takes.
    share = lambda size: [w for words in kinds.values() for w in pick(words, -(-size // len(kinds)))]
    insults = with_insertions(share(TRAINING_WORDS), rng)
    # Common words first, then at random, then those that the first machine takes for insults.
    common = sorted(harmless, key=lambda w: (-harmless[w], w))
    others = common[:TRAINING_WORDS // 2] + pick(common[TRAINING_WORDS // 2:], TRAINING_WORDS // 2)
    model = fit_words(insults, others, share(LANDMARKS // 2) + pick(others, LANDMARKS // 2))
    margins = np.concatenate([model.word_margins(common[i:i + WORDS_AT_ONCE])
                              for i in range(0, len(common), WORDS_AT_ONCE)])
    others += [common[i] for i in np.argsort(-margins, kind="stable")[:TRAINING_WORDS]]
    model = fit_words(insults, others, share(LANDMARKS // 2) + pick(others, LANDMARKS // 2))
    model.scale = logistic(np.c_[model.strongest(documents), np.ones(len(documents))], toxic)
    return model


def fit_words(insults: list[str], others: list[str], landmarks: list[str]) -> ToxicityModel:
    """Train the machine on words, in the space that their kernel values to the landmarks span."""
    numbers = np.unique(subsequences(landmarks)[1])
    marks = kernel_rows(landmarks, numbers)
    values, vectors = np.linalg.eigh(marks @ marks.T)
    kept = values > 1e-4 * values[-1]
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    words = insults + others
    near = np.concatenate([kernel_rows(words[i:i + 500], numbers) @ marks.T for i in range(0, len(words), 500)])
    labels = np.repeat([1.0, -1.0], [len(insults), len(others)])
    cost = np.repeat([2500 / len(insults), 2500 / len(others)], [len(insults), len(others)])
    found = squared_hinge(np.c_[near @ whiten, np.ones(len(words))], labels, cost)
    weights = np.zeros(SUBSEQUENCES)
    weights[numbers] = (whiten @ found[:-1]) @ marks
    return ToxicityModel(weights, float(found[-1]), np.zeros(STRONGEST + 1))


def logistic(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, by Newton steps that shrink until the loss falls."""
    loss = lambda w: np.logaddexp(0, -(2 * labels - 1) * (rows @ w)).sum() + 0.05 * w @ w
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-rows @ weights))
        step = np.linalg.solve(rows.T @ (rows * (p * (1 - p))[:, None]) + 0.1 * np.eye(len(weights)),
                               rows.T @ (labels - p) - 0.1 * weights)
        while loss(weights + step) > loss(weights) and np.abs(step).max() > 1e-6:
            step /= 2
        weights = weights + step
    return weights


def with_insertions(words: list[str], rng: np.random.Generator) -> list[str]:
    """The words, and each once more with a letter put in at random."""
    places, letters = rng.random(len(words)), rng.integers(0, 26, len(words))
    return words + [w[:1 + int(p * (len(w) - 1))] + string.ascii_lowercase[k] + w[1 + int(p * (len(w) - 1)):]
                    for w, p, k in zip(words, places, letters)]


def is_held_out(doc_id: Column) -> Column:
    """Every third document, by a hash of its id, never takes part in training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def sampled_ids(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A bounded, repeatable sample of the labelled documents: ``doc_id`` and ``toxic``.

    Every id draws a number; all above a limit that leaves about twice the sample
    go before any task ranks its rows, so more tasks do not send more of them.
    """
    labelled = (labels.where("toxic IN (0, 1)").where(~is_held_out(F.col("doc_id")))
                .select("doc_id", "toxic", unit_draw(F.col("doc_id")).alias("draw"))
                .join(docs.where("text IS NOT NULL").select("doc_id"), "doc_id", "left_semi"))
    found = dict(labelled.groupBy("toxic").count().collect())
    parts = [labelled.where((F.col("toxic") == label) & (F.col("draw") <= (2 * size + 100) / found.get(label, 1)))
             .orderBy("draw", "doc_id").limit(size) for label, size in ((1, TOXIC_SAMPLE), (0, CLEAN_SAMPLE))]
    return parts[0].unionByName(parts[1]).select("doc_id", "toxic")


def train_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the machine on a bounded sample of the labelled documents, whatever their length.

    Only the distinct words of the chosen documents, each up to ``REPEATS`` times,
    and a few shingle hashes reach the driver.
    """
    @gives_memory_back
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            words = [[w for w, n in Counter(words_of(t)).items() for _ in range(min(n, REPEATS))] for t in texts]
            least = [shingles[:4].view(np.int64) for shingles in
                     shingle_sets([t.encode("utf-8", "surrogatepass") for t in texts])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(words, pa.list_(pa.string())), pa.array(least, pa.list_(pa.int64()))],
                ["doc_id", "toxic", "words", "least"])

    chosen = F.broadcast(sampled_ids(docs, labels))  # at most TOXIC_SAMPLE + CLEAN_SAMPLE rows
    found = (docs.where("text IS NOT NULL").join(chosen, "doc_id")
             .select(F.col("doc_id").cast("long"), F.col("toxic").cast("long"), "text")
             .mapInArrow(gather, "doc_id long, toxic long, words array<string>, least array<long>")
             .toArrow().sort_by("doc_id"))
    found = found.take(pa.array(without_near_copies(found["least"].to_pylist()), pa.int64()))
    words = found["words"].combine_chunks()
    # Documents share the strings of equal words.
    coded = words.flatten().dictionary_encode()
    shared = np.array([*coded.dictionary.to_pylist(), None], dtype=object)[coded.indices.to_numpy()]
    ends = np.cumsum(words.value_lengths().to_numpy())
    return train(np.split(shared, ends[:-1]) if len(words) else [], found["toxic"].to_numpy())


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity ``score`` (0 to 1) and ``predicted`` label of every text; a null text is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size

    @gives_memory_back
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                scores = shared.value.scores(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty()) \
        .mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic, with all their columns; only its own text decides on a row."""
    shared = docs.sparkSession.sparkContext.broadcast(train_on_labels(docs, labels))  # of fixed size
    place = docs.columns.index("text")

    @gives_memory_back
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                scores = shared.value.scores(part.column(place).fill_null("").to_pylist())
                yield part.filter(pa.array(scores < TOXIC_FROM))

    return docs.mapInArrow(keep, docs.schema)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document of the corpus."""
    docs = read_table(spark, root, "documents")
    return score_documents(docs, train_on_labels(docs, read_table(spark, root, "labels")))
