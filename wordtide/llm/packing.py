"""Packing tokenized documents into sequences of a fixed length with little padding.

Only the number of pieces of each length decides how to pack: lengths are placed
longest first, each into the packs that are shortest so far.  The result is a few
patterns (which lengths share a sequence, and how often); documents then take the
places of their length by rank.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wordtide.llm.tables import read_table, saved, text_or_empty

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_TOKEN = 1                 # closes every document
PADDING = 0.01                # share of sequences beyond the least number that is put up with
SHORTEST_CUT = 32             # documents are never cut into shorter pieces to save padding
TEXT_BYTES = 1 << 24          # about so much text is tokenized at a time
WORDS_KEPT = 1 << 18          # word parts whose tokens a worker remembers

TOKENS = "doc_id long, tokens binary, n_tokens long, part int, rest int, nth long, whole_before long"
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Words:
    """Tokenizes many texts at once, each distinct word only once.

    White space always separates tokens here, so words can be tokenized alone.
    Words of plain ASCII need no normalizing but lower case and go straight to
    the model, part by part; all others take the tokenizer's whole way.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        split = json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.parts = regex.compile(f"{split}| ")
        model = self.tokenizer.model
        self.part_ids = lru_cache(WORDS_KEPT)(lambda part: [token.id for token in model.tokenize(part)])

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        # "<|" may start a special token, which is case-sensitive.
        plain = pc.and_(pc.match_substring_regex(coded.dictionary, r"^[\x21-\x7E]+$"),
                        pc.invert(pc.match_substring(coded.dictionary, "<|")))
        place = np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")
        known = pa.chunked_array([self._plain(coded.dictionary.filter(plain).to_pylist()),
                                  self._other(coded.dictionary.filter(pc.invert(plain)).to_pylist())])
        back = np.empty(len(place), np.int64)
        back[place] = np.arange(len(place))
        ids = known.combine_chunks().take(pa.array(back[coded.indices.to_numpy()]))
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _plain(self, words: list[str]) -> pa.ListArray:
        parts = pa.array(self.parts.findall(" ".join(words).lower()), pa.string()).dictionary_encode()
        distinct = parts.dictionary.to_pylist()
        ids = pa.array([[] if part == " " else self.part_ids(part) for part in distinct], pa.list_(pa.int32()))
        by_part = ids.take(parts.indices)
        spaces = np.flatnonzero(parts.indices.to_numpy() == distinct.index(" ")) if " " in distinct else []
        bounds = np.r_[0, spaces, len(parts)] if words else [0]
        return pa.ListArray.from_arrays(by_part.offsets.take(pa.array(bounds, pa.int64())), by_part.values)

    def _other(self, words: list[str]) -> pa.ListArray:
        found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False) if words else None
        of = np.array(found.word_ids if found else [], np.int64)
        offsets = np.r_[0, np.cumsum(np.bincount(of, minlength=len(words)))]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found.ids if found else [], pa.int32()))


@dataclass
class Pattern:
    """Which pieces share a sequence: runs of (length, how many), and how many sequences look like that."""

    runs: tuple[tuple[int, int], ...]
    count: int


def pack_lengths(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[Pattern]:
    """Place ``counts[length]`` pieces of each length, longest first, into the shortest packs so far.

    Packs that look alike are handled together, so the work follows the number
    of distinct lengths, not of pieces.
    """
    packs: list[tuple[int, int, Pattern]] = []      # (tokens used, age, packs), shortest first
    age = 0

    def put(used: int, runs: tuple, count: int) -> None:
        nonlocal age
        age += 1
        heapq.heappush(packs, (used, age, Pattern(runs, count)))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not packs or packs[0][0] + length > capacity:
                # New packs, as few as hold the rest of this length.
                most = capacity // length
                for each, count in ((most, left // most), (left % most, 1)):
                    if each and count:
                        put(each * length, ((length, each),), count)
                break
            used, _, pack = heapq.heappop(packs)
            # Each pack takes pieces until it is as long as the next shortest.
            level = packs[0][0] if packs else capacity
            each = max(1, min((min(level, capacity) - used) // length, left // pack.count))
            filled = min(pack.count, left // each)
            if filled < pack.count:
                put(used, pack.runs, pack.count - filled)
            put(used + each * length, (*pack.runs, (length, each)), filled)
            left -= each * filled
    return [pack for _, _, pack in packs]


def cut_lengths(counts: dict[int, int], piece: int) -> dict[int, int]:
    """The same documents cut after every ``piece`` tokens."""
    cut: dict[int, int] = {}
    for length, n in counts.items():
        for part, times in ((piece, length // piece), (length % piece, 1)):
            if part and times:
                cut[part] = cut.get(part, 0) + n * times
    return cut


def choose_cut(rests: dict[int, int], capacity: int) -> tuple[int, list[Pattern]]:
    """The longest pieces that pack with little padding, and how.

    Documents stay whole where that wastes little; otherwise they are cut after
    every half, quarter and so on of a sequence.
    """
    least = -(-sum(length * n for length, n in rests.items()) // capacity)
    piece, best = capacity, None
    while piece >= SHORTEST_CUT:
        patterns = pack_lengths(cut_lengths(rests, piece), capacity)
        sequences = sum(pattern.count for pattern in patterns)
        if best is None or sequences < best[0]:
            best = sequences, piece, patterns
        if sequences <= least * (1 + PADDING):
            break
        piece //= 2
    return best[1:]


class Places:
    """Where each piece goes, by its length and its rank among the pieces of that length.

    ``rests`` counts the documents by the tokens left after their full sequences.
    """

    def __init__(self, rests: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> None:
        self.piece, patterns = choose_cut(rests, capacity)
        # Rank of the first cut and of the first last piece that documents with a given rest have.
        self.first = np.zeros((2, capacity), np.int64)
        taken = np.zeros(capacity + 1, np.int64)
        for length, n in sorted(rests.items()):
            for i, (part, times) in enumerate(((self.piece, length // self.piece), (length % self.piece, 1))):
                self.first[i, length] = taken[part]
                taken[part] += n * times
        self.sequences, placed, rows = 0, np.zeros(capacity + 1, np.int64), []
        for pattern in patterns:
            offset = 0
            for length, each in pattern.runs:
                rows.append((length << 48 | int(placed[length]), placed[length], self.sequences, each, offset))
                placed[length] += each * pattern.count
                offset += length * each
            self.sequences += pattern.count
        self.keys, self.from_rank, self.sequence, self.each, self.offset = \
            np.array(sorted(rows), np.int64).reshape(-1, 5).T

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence number and offset of pieces."""
        run = np.searchsorted(self.keys, length << 48 | rank, side="right") - 1
        pack, place = np.divmod(rank - self.from_rank[run], self.each[run])
        return self.sequence[run] + pack, self.offset[run] + place * length


def slices(batch: pa.RecordBatch, sizes: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in order, about ``most`` of ``sizes`` at a time, a longer row alone."""
    step = np.cumsum(sizes) // most
    for rows in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(step)) + 1):
        if len(rows):
            yield batch.slice(rows[0], len(rows))


def tokenize_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids of every text, with the document's place among those of its task.

    ``rest`` is the number of tokens after the full sequences, ``nth`` the rank
    among the task's documents with that rest and ``whole_before`` the number of
    full sequences before it.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task = Words(tokenizer_path), TaskContext.get().partitionId()
        kind = np.dtype("<u2" if words.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        seen, whole_before = np.zeros(SEQUENCE_TOKENS, np.int64), 0
        for batch in batches:
            for part in slices(batch, pc.binary_length(batch.column(1)).to_numpy(), TEXT_BYTES):
                ids = words.encode(part.column(1))
                bounds = ids.offsets.to_numpy()
                tokens = np.insert(ids.values.to_numpy()[bounds[0]:bounds[-1]].astype(kind), bounds[1:] - bounds[0],
                                   END_TOKEN)
                ends = np.cumsum(np.diff(bounds) + 1)
                lengths = np.diff(ends, prepend=0)
                whole, rest = np.divmod(lengths, SEQUENCE_TOKENS)
                order = np.argsort(rest, kind="stable")
                first = np.searchsorted(rest[order], rest[order])
                nth = np.empty(len(rest), np.int64)
                nth[order] = np.arange(len(rest)) - first + seen[rest[order]]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), cut_binary(tokens, ends), pa.array(lengths),
                     pa.array(np.full(len(rest), task, np.int32)), pa.array(rest, pa.int32()), pa.array(nth),
                     pa.array(whole_before + np.cumsum(whole) - whole)],
                    [column.split()[0] for column in TOKENS.split(", ")])
                seen += np.bincount(rest, minlength=SEQUENCE_TOKENS)
                whole_before += int(whole.sum())

    return docs.select(F.col("doc_id").cast("long"), text_or_empty()).mapInArrow(encode, TOKENS)


def cut_binary(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of consecutive stretches of ``values``, which end at ``ends``."""
    offsets = (np.r_[0, ends] * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Pack the tokens of all documents (``doc_id``, ``text``) into sequences of at most 2048.

    Returns a row for each piece: ``doc_id``, ``start`` (tokens of its document
    before it), ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset``.  Every document ends with an end token, so a
    null or empty text gives a piece of one token.  Rows that share an id, or have
    none, are packed one by one.  An empty table gives no rows; other columns are
    ignored.
    """
    tokens = saved(tokenize_documents(docs, tokenizer_path), "document-tokens")
    by_task = saved(tokens.groupBy("part", "rest").agg(
        F.count("*").alias("documents"),
        F.sum(F.expr(f"n_tokens DIV {SEQUENCE_TOKENS}")).alias("whole")), "token-lengths")
    rests = {row["rest"]: row["documents"] for row in  # at most one row for each length below 2048
             by_task.where("rest > 0").groupBy("rest").agg(F.sum("documents").alias("documents")).collect()}
    shared = docs.sparkSession.sparkContext.broadcast(Places(rests))  # bounded by the lengths, see pack_lengths
    # Ranks go on from task to task; these tables have a row for each task and length.
    before = lambda window: window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = by_task.groupBy("part").agg(F.sum("whole").alias("whole")).select(
        "part", F.coalesce(F.sum("whole").over(before(Window.partitionBy())), F.lit(0)).alias("first_whole"))
    starts = saved(by_task.select("part", "rest", F.coalesce(
        F.sum("documents").over(before(Window.partitionBy("rest"))), F.lit(0)).alias("first")).join(whole, "part"),
        "token-ranks")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch["n_tokens"].to_numpy(), TEXT_BYTES):
                yield place_pieces(part, shared.value)

    return tokens.join(starts, ["part", "rest"]).select(
        "doc_id", "tokens", "n_tokens", F.col("rest").cast("long"), (F.col("first") + F.col("nth")).alias("rank"),
        (F.col("first_whole") + F.col("whole_before")).alias("whole_rank")).mapInArrow(place, PIECES)


def place_pieces(docs: pa.RecordBatch, places: Places) -> pa.RecordBatch:
    """Cut tokenized documents into pieces and give each its place."""
    n_tokens, rest, rank, whole_rank = (docs[name].to_numpy() for name in ("n_tokens", "rest", "rank", "whole_rank"))
    whole, cuts = n_tokens // SEQUENCE_TOKENS, rest // places.piece
    pieces = whole + cuts + (rest % places.piece > 0)
    of = np.repeat(np.arange(len(pieces)), pieces)
    nth = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    is_whole, is_cut = nth < whole[of], nth < (whole + cuts)[of]
    length = np.where(is_whole, SEQUENCE_TOKENS, np.where(is_cut, places.piece, rest[of] % places.piece))
    sequence, offset = places.sequences + whole_rank[of] + nth, np.zeros(len(of), np.int64)
    low = ~is_whole
    among = np.where(is_cut, places.first[0][rest[of]] + rank[of] * cuts[of] + nth - whole[of],
                     places.first[1][rest[of]] + rank[of])
    sequence[low], offset[low] = places.find(length[low], among[low])
    data = b"".join(docs["tokens"].to_pylist())
    ids = np.frombuffer(data, f"<u{len(data) // int(n_tokens.sum())}").astype("<u4")
    ends = np.cumsum(length)
    start = ends - length - np.repeat(np.cumsum(n_tokens) - n_tokens, pieces)
    return pa.RecordBatch.from_arrays(
        [docs["doc_id"].take(pa.array(of)), pa.array(start), pa.array(length), cut_binary(ids, ends),
         pa.array(n_tokens[of]), pa.array(sequence), pa.array(offset)],
        [column.split()[0] for column in PIECES.split(", ")])


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """The tokenizer in a folder, which ``TOKENIZER_DIR`` names by default."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Places of all documents of the corpus in training sequences, with a checksum of each piece's ids."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_file()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
