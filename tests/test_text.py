"""Word splitting, decoding, case folding and time formatting on hand-built lines."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import record
from tests.model import tokens as model_tokens
from wordtide.functions.text import clean_request_word, decode_utf8, format_time
from wordtide.operators import tokens as tok

TOKEN_CASES = [
    ("Word word, WORD!", ["word", "word", "word"]),
    (" word", ["", "word"]),
    ("word ", ["word"]),
    ("", [""]),
    ("!!!", []),
    ("don't re-run", ["don", "t", "re", "run"]),
    ("a_b 3.14", ["a_b", "3", "14"]),
    ("Café ÜBER", ["café", "über"]),
    ("你好，世界", ["你好", "世界"]),
    ("a😀b", ["a", "b"]),
    ("a\nb", ["a", "b"]),
    (" x\ty", ["", "x", "y"]),
    ("Ⅻ x", ["ⅻ", "x"]),
    ("a‍b é", ["a‍b", "é"]),
    ("ΟΔΟΣ", ["οδος"]),
]


def test_split_lines_cases(make_records):
    rows = [record(text, offset=i) for i, (text, _) in enumerate(TOKEN_CASES)]
    got = {r.offset: r.tokens for r in tok.split_lines(make_records(rows)).collect()}
    for i, (text, expected) in enumerate(TOKEN_CASES):
        assert got[i] == expected, text
        assert model_tokens(text.lower()) == expected, text


def test_split_without_empty_token(make_records):
    rows = [record(text, offset=i) for i, (text, _) in enumerate(TOKEN_CASES)]
    got = {r.offset: r.tokens for r in tok.split_lines(make_records(rows), keep_empty=False).collect()}
    for i, (_, expected) in enumerate(TOKEN_CASES):
        assert got[i] == [t for j, t in enumerate(expected) if not (j == 0 and t == "")]


def test_null_and_untimed_records_are_skipped(make_records):
    import datetime as dt
    rows = [record(None, offset=1), record("kept", offset=2),
            record("no time", offset=3, when=dt.datetime(1969, 12, 31, 23, 59, 59, 999000))]
    got = tok.split_lines(make_records(rows)).collect()
    assert [(r.offset, r.tokens) for r in got] == [(2, ["kept"])]


@pytest.mark.parametrize("raw", [b"ok\xe2\x82", b"\xf0\x80\x80x", b"a\xffb", b"\xed\xa0\x80", b"\xc3", b"\xf4\x90\x80\x80"])
def test_invalid_utf8_is_replaced_per_maximal_subpart(spark, raw):
    got = spark.createDataFrame([(raw,)], "b binary").select(decode_utf8("b").alias("s")).first().s
    assert got == raw.decode("utf-8", "replace")


def test_lower_case_mapping(spark):
    words = ["İSTANBUL", "ΟΔΟΣ ΣΑΣ", "ẞ", "ǅ"]
    got = [r.l for r in spark.createDataFrame([(w,) for w in words], "w string")
           .select(F.lower("w").alias("l")).collect()]
    assert got == [w.lower() for w in words]


def test_request_words_are_trimmed_and_lowered(spark):
    got = [r.w for r in spark.createDataFrame([(" \tThe\t ",), ("WORD",), (None,), ("",)], "w string")
           .select(clean_request_word("w").alias("w")).collect()]
    assert got == ["the", "word", None, ""]


def test_format_time_truncates_milliseconds(spark):
    import datetime as dt
    ts = dt.datetime(2026, 4, 6, 0, 59, 22, 988000)
    got = spark.createDataFrame([(ts,)], "t timestamp").select(format_time("t").alias("s")).first().s
    assert got == "2026-04-06 00:59:22"
