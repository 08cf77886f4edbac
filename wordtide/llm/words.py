"""Word shingles of many texts at once, hashed in numpy.

A word is a run of anything but ASCII white space, A-Z lower-cased.  Hashes have
64 bits; equal word sequences always hash alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 20          # texts are hashed about this many bytes at a time
_ODD = 0x9E3779B97F4A7C15      # any odd 64-bit constant
_STEPS = np.array([0xD6E8FEB86659FD93 + 2 * i for i in range(SHINGLE_WORDS)], dtype=np.uint64)

_byte = np.arange(256)
_SPACE = (_byte == 0x20) | ((_byte >= 0x09) & (_byte <= 0x0D))
_FOLDED = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte)
_LETTERS = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)[_FOLDED]
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread hash differences over all 64 bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def _powers_upto(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64 and their inverses."""
    global _powers
    if len(_powers[0]) < length:
        size = max(length, 2 * CHUNK_BYTES)
        _powers = tuple(np.cumprod(np.r_[1, np.full(size - 1, base)].astype(np.uint64), dtype=np.uint64)
                        for base in (np.uint64(_ODD), np.uint64(pow(_ODD, -1, 1 << 64))))
    return _powers


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin and end."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    power, inverse = _powers_upto(len(data))
    word = np.r_[False, ~_SPACE[data]].view(np.int8)
    edges = np.flatnonzero(word[1:] != word[:-1])
    first, end = edges[::2], edges[1::2]
    # Differences of a running sum give each word's polynomial hash.
    sums = np.r_[np.uint64(0), np.cumsum(_LETTERS[data] * power[:len(data)], dtype=np.uint64)]
    starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    return mix((sums[end] - sums[first]) * inverse[first]), np.searchsorted(first, starts)


def _chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for text in texts:
        if chunk and size + len(text) > CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Each text's distinct five-word shingles as sorted hashes.

    A text of one to four words has its whole sequence as one shingle; a text
    without words has none.
    """
    for chunk in _chunks(texts):
        words, bounds = word_hashes(chunk)
        long = max(0, len(words) - SHINGLE_WORDS + 1)
        shingles = mix(sum(words[i:i + long] * _STEPS[i] for i in range(SHINGLE_WORDS)))
        for begin, end in zip(bounds[:-1], bounds[1:]):
            if end - begin >= SHINGLE_WORDS:
                ordered = np.sort(shingles[begin:end - SHINGLE_WORDS + 1])
                yield ordered[np.r_[True, ordered[1:] != ordered[:-1]]]
            elif end > begin:
                short = (words[begin:end] * _STEPS[:end - begin]).sum(dtype=np.uint64)
                yield mix(np.array([short + np.uint64(end - begin)], dtype=np.uint64))
            else:
                yield np.empty(0, np.uint64)


def packed(texts: pa.Array) -> pa.Array:
    """Texts compressed one by one, for the way between executors: a third less than Spark's own blocks."""
    pack = zstandard.ZstdCompressor(level=1).compress
    return pa.array([None if text is None else pack(text) for text in texts.cast(pa.binary()).to_pylist()], pa.binary())


def unpacked(texts: list[bytes]) -> list[bytes]:
    unpack = zstandard.ZstdDecompressor().decompress
    return [unpack(text) for text in texts]


def packed_shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Shingle sets of packed texts, which take a third of the room of their shingles."""
    return shingle_sets(unpacked(texts))
