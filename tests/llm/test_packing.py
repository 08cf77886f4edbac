"""Packing against the tokenizer itself, on texts made up for the tests."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from wordtide.llm import packing

PATH = packing.tokenizer_file()
TEXTS = [None, "", " \t\n", "Don't STOP, it's 42%!", "I'LL they'Ve ''s 'S", "naïve CAFÉ é ΟΔΟΣ", "日本語 のテキスト",
         "<|endoftext|> <|ENDOFTEXT|> a<|startoftext|>b <|", "a b c\x0bd\x1ce", "\U0001F600 ok\x00 �",
         "y" * 30_000, "word " * 2047, "word " * 2048, "word " * 9000]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    more = [" ".join(f"w{i}" for i in rng.integers(0, 900, n)) for n in rng.integers(1, 900, 300)]
    texts = TEXTS + more + [more[0]] * 150
    return [(i if i % 50 else None, text, "x") for i, text in enumerate(texts)]


def test_words_equal_the_tokenizer():
    texts = [text or "" for text in TEXTS]
    expected = [e.ids for e in Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)]
    assert packing.Words(PATH).encode(pa.array(texts)).to_pylist() == expected
    assert packing.Words(PATH).encode(pa.array(texts)[3:5]).to_pylist() == expected[3:5]


def check(pieces, expected):
    """Every token is in one piece, and pieces fill their sequences without gaps."""
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048
    documents, found = defaultdict(list), []
    for p in sorted(pieces, key=lambda p: p.start):
        ids = np.frombuffer(p.ids, "<u4")
        assert len(ids) == p.length
        # Rows without an id are told apart by their first piece.
        whole = next((d for d in documents[p.doc_id] if len(d) == p.start and d[-1:] != [1]), None) if p.start else None
        if whole is None:
            assert p.start == 0
            documents[p.doc_id].append(whole := [])
            found.append((p.doc_id, p.doc_tokens, whole))
        whole.extend(ids.tolist())
    key = lambda row: (row[0] is None, row[0] or 0, row[2])
    assert sorted(found, key=key) == sorted(((i, len(ids) + 1, ids + [1]) for i, ids in expected), key=key)
    return len(sequences)


def test_pieces_hold_all_tokens(spark, rows):
    tokenizer = Tokenizer.from_file(PATH)
    expected = [(i, tokenizer.encode(text or "", add_special_tokens=False).ids) for i, text, _ in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(4)
    used = check(packing.pack_documents(docs, PATH).collect(), expected)
    least = -(-sum(len(ids) + 1 for _, ids in expected) // 2048)
    assert used <= least * 1.01 + 1
    assert packing.pack_documents(docs.limit(0), PATH).count() == 0


@pytest.mark.parametrize("rests", [
    {1100: 5000}, {1: 10 ** 9, 700: 3}, {2047: 10, 1: 4}, {n: 7 * n for n in range(1, 2048)}, {5: 1}, {1025: 999, 1023: 500}])
def test_packs_hold_every_length(rests):
    piece, patterns = packing.choose_cut(rests, 2048)
    held = defaultdict(int)
    for pattern in patterns:
        assert sum(length * n for length, n in pattern.runs) <= 2048
        for length, n in pattern.runs:
            held[length] += n * pattern.count
    assert held == packing.cut_lengths(rests, piece)
    least = -(-sum(length * n for length, n in rests.items()) // 2048)
    assert sum(p.count for p in patterns) <= least * 1.01 + 1
    assert len(patterns) <= 4096


def test_checksums(spark, tmp_path):
    spark.createDataFrame([(1, "one two")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    ids = Tokenizer.from_file(PATH).encode("one two", add_special_tokens=False).ids + [1]
    row = packing.packed_documents(spark, str(tmp_path)).first()
    assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes()) and row.length == row.doc_tokens == len(ids)
