"""Busiest minutes and suggested words, against plain definitions."""

from __future__ import annotations

import datetime as dt
import random
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest

from tests import model
from tests.conftest import at
from wordtide.operators.bursts import busiest_spans
from wordtide.operators.spelling import nearest_words
from wordtide.plans import insights

MINUTE = dt.timedelta(seconds=60)


@pytest.fixture(scope="module")
def table(data_dir):
    root = f"{data_dir}/odd"
    return root, model.load(f"{root}/line_records.parquet")


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def nearest(word: str, known: dict[str, int]) -> tuple[str, int, int]:
    distance, less, found = min((edits(word, k), -n, k) for k, n in known.items() if k)
    return found, distance, -less


def peak(times: list[dt.datetime]) -> tuple[dt.datetime, int]:
    times = sorted(times)
    cnt, first = max((bisect_left(times, t + MINUTE) - bisect_left(times, t), -i) for i, t in enumerate(times))
    return times[-first], cnt


def test_busiest_minutes_of_a_topic(spark, table):
    root, rows = table
    times, windows = defaultdict(list), Counter()
    for word, ts in model.occurrences(rows):
        times[word].append(ts)
        windows[word, ts.replace(second=0, microsecond=0)] += 1
    largest = Counter()
    for (word, _), n in windows.items():
        largest[word] = max(largest[word], n)
    got = insights.word_peak_minutes(spark, root).collect()
    assert len(got) == len(times)
    for r in got:
        assert (r.peak_start.replace(tzinfo=model.UTC), r.peak_cnt) == peak(times[r.word])
        assert r.window_cnt == largest[r.word]
        assert r.missed_alert == (r.peak_cnt > 10 >= r.window_cnt)


def test_spans_cross_stretches_and_end_before_their_last_instant(spark):
    hour = 3_600_000
    rows = [("edge", at(hour - 1)), ("edge", at(hour)), ("edge", at(hour + 59_998)), ("edge", at(hour + 59_999)),
            ("tie", at(0)), ("tie", at(60_000)), ("tie", at(180_000))]
    got = {r.word: r[1:] for r in busiest_spans(spark.createDataFrame(rows, "word string, ts timestamp")).collect()}
    assert got == {"edge": (at(hour - 1), 3, 3), "tie": (at(0), 1, 1)}
    assert busiest_spans(spark.createDataFrame([], "word string, ts timestamp")).collect() == []


def test_suggestions_for_unknown_requests(spark, table):
    root, rows = table
    totals = Counter(word for word, _ in model.occurrences(rows))
    expected = {}
    for r in model.load(f"{root}/watch_words.parquet"):
        word = model.clean_word(r["word"])
        if word is None:
            expected[r["watch_id"]] = (None, None, None, None)
        elif word not in totals:
            expected[r["watch_id"]] = (word, *nearest(word, totals))
    got = insights.watch_word_suggestions(spark, root).collect()
    assert len(got) == len(expected)
    assert {r.watch_id: r[1:] for r in got} == expected


def test_nearest_words_at_any_distance(spark):
    draw = random.Random(5)
    some = lambda most, letters="abcé😀": "".join(draw.choice(letters) for _ in range(draw.randint(1, most)))
    known = {some(12): draw.randint(1, 4) for _ in range(300)} | {"": 99}
    words = {some(14) for _ in range(300)} | {some(9, "xyz") for _ in range(20)} | {""}
    got = nearest_words(spark.createDataFrame([(w,) for w in words], "word string"),
                        spark.createDataFrame(list(known.items()), "word string, cnt long")).collect()
    assert {r.word: r[1:] for r in got} == {word: nearest(word, known) for word in words}


def test_no_known_words(spark):
    words = spark.createDataFrame([("word",)], "word string")
    assert nearest_words(words, spark.createDataFrame([("", 3)], "word string, cnt long")).collect() == []
