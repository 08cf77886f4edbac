"""SentencePiece encoding and decoding: unigram Viterbi over a double-array trie of pieces."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.tables import gives_memory_back, read_table, text_or_empty

MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"          # stands for a space inside the pieces
BYTE_PENALTY = 10.0            # a byte scores this much below the rarest piece
DOCS_AT_ONCE = 512
CHUNKS_A_PASS = 8192
_WINDOW = 1024
LONG_CHUNK = 48                # chunks up to this many bytes are segmented side by side

# Pieces hold spaces at their start only, so a best segmentation never joins two such chunks.
_CHUNK = re.compile(r" *[^ ]+| +")


@dataclass
class Pieces:
    """A vocabulary: a double-array trie over bytes, log scores, and the bytes of each piece.

    A state ``s`` has a child for byte ``b`` at ``t = base[s] + b + 1`` when
    ``check[t] == s``; ``piece[t]`` is the piece that ends there, or -1.
    """

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    score: np.ndarray
    text: list[bytes]
    byte_ids: np.ndarray
    longest: int

    @property
    def byte_score(self) -> float:
        return float(self.score.min()) - BYTE_PENALTY


def double_array(words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Base, check and piece arrays of a trie; siblings take the first free places that fit."""
    root: dict = {}
    for word, number in words.items():
        node = root
        for byte in word:
            node = node.setdefault(byte + 1, {})
        node[0] = number
    size = 2 * sum(map(len, words)) + 4 * _WINDOW
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    taken = np.zeros(size, bool)
    taken[0] = True
    fitted = [1] * 257     # where a node with so many children last fitted; fuller places are behind
    waiting = [(0, root)]
    while waiting:
        state, node = waiting.pop()
        piece[state] = node.pop(0, -1)
        if not node:
            continue
        codes = np.array(sorted(node))
        start, fits = fitted[len(codes)], np.zeros(1, bool)
        while not fits.any():      # try a window of starts at once
            fits = ~np.logical_or.reduce([taken[start + c:start + c + _WINDOW] for c in codes])
            start += int(fits.argmax()) if fits.any() else _WINDOW
        fitted[len(codes)] = start
        base[state] = start
        taken[start + codes] = True
        check[start + codes] = state
        waiting += [(start + code, node[code]) for code in codes.tolist()]
    used = int(np.flatnonzero(taken)[-1]) + 258   # a lookup never leaves the arrays
    return base[:used], check[:used], piece[:used]


def load_pieces(model_path: str) -> Pieces:
    """Read the pieces of a SentencePiece model.

    A model made by merging scores its pieces by rank, -1, -2 and so on.  Ranks
    become log probabilities by Zipf's law; scores of a unigram model stay.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    count = model.get_piece_size()
    text, byte_ids, usable = [b""] * count, np.full(256, model.unk_id(), np.int32), {}
    for i in range(count):
        if model.is_byte(i):
            value = int(model.id_to_piece(i)[3:-1], 16)
            byte_ids[value], text[i] = i, bytes([value])
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            text[i] = model.id_to_piece(i).replace(SPACE_MARK, " ").encode()
            usable[text[i]] = i
    if any(b" " in word.lstrip(b" ") for word in usable):
        raise ValueError("pieces with a space after a letter are not supported")
    score = np.array([model.get_score(i) for i in range(count)])
    ids = np.array(list(usable.values()))
    if np.array_equal(score[ids], np.round(score[ids])):
        ranks = np.empty(len(ids))
        ranks[np.argsort(-score[ids], kind="stable")] = np.arange(1, len(ids) + 1)
        score[ids] = -np.log(ranks + 1) - np.log(np.log(len(ids)))
    score[np.setdiff1d(np.arange(count), ids)] = score[ids].min()
    base, check, piece = double_array(usable)
    return Pieces(base, check, piece, score, text, byte_ids, max(map(len, usable)))


def segment(grid: np.ndarray, lengths: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The best-scoring pieces of many chunks: one Viterbi pass over all of them side by side.

    Column ``k`` of ``grid`` holds the bytes of chunk ``k``.  What no piece covers
    falls back to single bytes.  Returns all piece ids, chunk after chunk, and
    their number in each chunk.
    """
    width, n = grid.shape
    best = np.full((width + 1, n), -np.inf)
    best[0] = 0.0
    came, used = np.zeros((width + 1, n), np.int32), np.zeros((width + 1, n), np.int32)
    for i in range(width):
        value, end = best[i] + pieces.byte_score, best[i + 1]
        better = value > end
        end[better], came[i + 1][better], used[i + 1][better] = \
            value[better], i, pieces.byte_ids[grid[i][better]]
        rows, state = np.flatnonzero(lengths > i), 0
        for j in range(i, min(width, i + pieces.longest)):
            following = pieces.base[state] + grid[j][rows] + 1
            ok = (pieces.check[following] == state) & (lengths[rows] > j)
            rows, state = rows[ok], following[ok]
            if not len(rows):
                break
            found = pieces.piece[state]
            value = best[i][rows] + pieces.score[found]
            better = (found >= 0) & (value > best[j + 1][rows])
            at = rows[better]
            best[j + 1][at], came[j + 1][at], used[j + 1][at] = value[better], i, found[better]
    # Walk all chunks back from their ends, then put the pieces in reading order.
    at, rows, steps = lengths.copy(), np.flatnonzero(lengths), []
    while len(rows):
        steps.append((rows, used[at[rows], rows]))
        at[rows] = came[at[rows], rows]
        rows = rows[at[rows] > 0]
    chunk_of, ids = (np.concatenate(x) for x in zip(*steps[::-1])) if steps else (np.zeros(0, int),) * 2
    return ids[np.argsort(chunk_of, kind="stable")], np.bincount(chunk_of, minlength=n)


def segment_long(chunk: bytes, pieces: Pieces) -> list[int]:
    """The same for one chunk of any length, walking it once with plain lists."""
    best, came, used = [0.0] + [-np.inf] * len(chunk), [0] * (len(chunk) + 1), [0] * (len(chunk) + 1)
    for i in range(len(chunk)):
        if best[i] + pieces.byte_score > best[i + 1]:
            best[i + 1], came[i + 1], used[i + 1] = best[i] + pieces.byte_score, i, int(pieces.byte_ids[chunk[i]])
        state = 0
        for j in range(i, min(len(chunk), i + pieces.longest)):
            following = pieces.base[state] + chunk[j] + 1
            if pieces.check[following] != state:
                break
            state, found = following, int(pieces.piece[following])
            if found >= 0 and best[i] + pieces.score[found] > best[j + 1]:
                best[j + 1], came[j + 1], used[j + 1] = best[i] + pieces.score[found], i, found
    ids, at = [], len(chunk)
    while at:
        ids.append(used[at])
        at = came[at]
    return ids[::-1]


def segment_all(chunks: pa.StringArray, pieces: Pieces) -> pa.ListArray:
    """Piece ids of every chunk; chunks of like length share a pass."""
    data = np.frombuffer(chunks.buffers()[2] or b"", np.uint8)
    offsets = np.frombuffer(chunks.buffers()[1], np.int32)[chunks.offset:chunks.offset + len(chunks) + 1]
    lengths = np.diff(offsets).astype(np.int64)
    order = np.argsort(lengths, kind="stable")
    short = int((lengths <= LONG_CHUNK).sum())
    ids, counts = [], []
    for start in range(0, short, CHUNKS_A_PASS):
        part = order[start:min(short, start + CHUNKS_A_PASS)]
        places = offsets[part] + np.arange(lengths[part[-1]])[:, None]
        found, count = segment(data[np.minimum(places, len(data) - 1)], lengths[part], pieces)
        ids.append(found)
        counts.append(count)
    for i in order[short:]:
        found = segment_long(data[offsets[i]:offsets[i + 1]].tobytes(), pieces)
        ids.append(np.array(found, np.int32))
        counts.append([len(found)])
    ends = np.r_[0, np.cumsum(np.concatenate(counts or [[]]))].astype(np.int32)
    flat = pa.array(np.concatenate(ids or [[]]).astype(np.int32))
    return pa.ListArray.from_arrays(pa.array(ends), flat).take(pa.array(np.argsort(order)))


def encode_texts(texts: list[str], pieces: Pieces) -> pa.ListArray:
    """Piece ids of every text.  Each distinct chunk of the texts is segmented once."""
    found = [_CHUNK.findall(" " + text) if text else [] for text in texts]
    coded = pa.array([c for chunks in found for c in chunks], pa.string()).dictionary_encode()
    by_chunk = segment_all(coded.dictionary, pieces).take(coded.indices)
    ends = np.r_[0, np.cumsum([len(chunks) for chunks in found])]
    return pa.ListArray.from_arrays(by_chunk.offsets.take(pa.array(ends)), by_chunk.values)


def decode_pieces(ids: pa.ListArray, pieces: Pieces) -> list[str]:
    """Texts of piece ids: bytes join, and the space put before the first word goes."""
    table = pa.array(pieces.text, pa.binary())
    joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, table.take(ids.values)), b"")
    return [b[1:].decode("utf-8", "replace") if b[:1] == b" " else b.decode("utf-8", "replace")
            for b in joined.to_pylist()]


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Piece ids of every text: ``doc_id``, ``text_sha256`` and ``ids``.

    A null or empty text has no pieces.  Texts of any length are encoded whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(model_path))  # fixed by the vocabulary
    text = text_or_empty()

    @gives_memory_back
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, DOCS_AT_ONCE):
                part = batch.slice(start, DOCS_AT_ONCE)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), encode_texts(part.column(2).to_pylist(), shared.value)],
                    ["doc_id", "text_sha256", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(text, 256), text) \
        .mapInArrow(encode, "doc_id long, text_sha256 string, ids array<int>")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add the ``text`` that the column ``ids`` stands for; null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(load_pieces(model_path))

    @gives_memory_back
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, DOCS_AT_ONCE):
                part = batch.slice(start, DOCS_AT_ONCE)
                ids = part.column(part.schema.get_field_index("ids"))
                kept = ids.is_valid().to_numpy(zero_copy_only=False)
                flat = pa.array(ids.fill_null([]).to_pylist(), ids.type)
                texts = [t if k else None for t, k in zip(decode_pieces(flat, shared.value), kept)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 [*part.schema.names, "text"])

    return encoded.mapInArrow(decode, encoded.drop("text").withColumn("text", F.lit("")).schema)


def model_file(tokenizer_dir: str | None = None) -> str:
    """The vocabulary in a folder, which ``TOKENIZER_DIR`` names by default."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{MODEL_FILE}"


def encode_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every text: ``doc_id``, ``n_pieces``, ``ids``, ``round_trip``.

    ``round_trip`` says whether decoding gave the very text back.
    """
    model = model_file(tokenizer_dir)
    decoded = decode_documents(encode_documents(docs, model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids",
                          (F.sha2("text", 256) == F.col("text_sha256")).alias("round_trip"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of every document of the corpus."""
    return encode_corpus(read_table(spark, root, "documents"))
