"""Totals, windows, sessions, lookups and alerts on a hand-built timeline.

Times are milliseconds after 2024-01-01 00:00:00 UTC.  The timeline puts
events exactly one gap apart (same session), one gap plus 1 ms apart (new
session), on window edges, and a late event that bridges two sessions.
"""

import pytest
from pyspark.sql import functions as F

from tests.conftest import at, record
from wordtide.operators import counts as cnt
from wordtide.operators import readers as rd
from wordtide.operators import tokens as tok
from wordtide.operators import trends as tr

TIMELINE = [
    (0, "Word word, WORD!"),
    (20000, "word other"),
    (60000, "word"),
    (40000, "word"),
    *[(80001, "word ")] * 11,
    (119999, " other"),
    *[(120000, "ten ")] * 10,
    *[(120000, "old ")] * 11,
    (150000, "old"),
]


@pytest.fixture(scope="module")
def words(make_records):
    rows = [record(text, ms, offset=i) for i, (ms, text) in enumerate(TIMELINE)]
    return tok.words(make_records(rows)).cache()


def test_totals(words):
    got = {r.word: r.cnt for r in cnt.running_count(words).collect()}
    assert got == {"": 1, "old": 12, "other": 2, "ten": 10, "word": 17}


def test_windows(words):
    got = {(r.word, r.window_start): (r.window_end, r.cnt) for r in cnt.tumbling_count(words).collect()}
    assert got == {
        ("", at(60000)): (at(120000), 1),
        ("old", at(120000)): (at(180000), 12),
        ("other", at(0)): (at(60000), 1),
        ("other", at(60000)): (at(120000), 1),
        ("ten", at(120000)): (at(180000), 10),
        ("word", at(0)): (at(60000), 5),
        ("word", at(60000)): (at(120000), 12),
    }


def test_sessions(words):
    got = {(r.word, r.session_start): (r.session_end, r.cnt) for r in cnt.session_count(words).collect()}
    assert got == {
        ("", at(119999)): (at(119999), 1),
        ("old", at(120000)): (at(120000), 11),
        ("old", at(150000)): (at(150000), 1),
        ("other", at(20000)): (at(20000), 1),
        ("other", at(119999)): (at(119999), 1),
        ("ten", at(120000)): (at(120000), 10),
        ("word", at(0)): (at(60000), 6),
        ("word", at(80001)): (at(80001), 11),
    }


def test_sessions_split_by_buckets_are_stitched(words):
    small = cnt.sessionize(words, "word", bucket_seconds=30)
    full = cnt.session_count(words)
    assert sorted(small.select("word", "session_start", "session_end", "cnt").collect()) == sorted(full.collect())


def test_lookups_and_alerts(words, spark):
    totals = cnt.running_count(words)
    sessions = cnt.session_count(words)
    windows = cnt.tumbling_count(words)
    watch = spark.createDataFrame(
        [(1, " Word ", "total", None, None, None, at(0)), (2, "absent", "total", None, None, None, at(0)),
         (3, "word", "window", None, at(0), at(60000), at(0)), (4, "word", "window", None, at(1), at(60000), at(0)),
         (5, "WORD", "session", 20, None, None, at(0)), (6, None, "total", None, None, None, at(0))],
        "watch_id long, word string, kind string, threshold long, range_from timestamp, range_to timestamp, "
        "requested_at timestamp")
    look = {r.watch_id: (r.word, r.cnt, r.report, r.alert)
            for r in rd.total_lookup(totals, rd.requests_of(watch, "total")).collect()}
    assert look == {1: ("word", 17, "Count for Word 17", True), 2: ("absent", None, "Count for Word null", False),
                    6: (None, None, "Count for Word null", False)}
    ranges = sorted((r.watch_id, r.window_start, r.cnt)
                    for r in rd.window_range(windows, rd.requests_of(watch, "window")).collect())
    assert ranges == [(3, at(0), 5), (3, at(60000), 12), (4, at(60000), 12)]
    latest = rd.latest_session_lookup(sessions, rd.requests_of(watch, "session")).collect()
    assert [(r.session_start, r.cnt, r.alert) for r in latest] == [(at(80001), 11, False)]
    assert latest[0].report == ("Count of 'word' @  SessionStartTime : 2024-01-01 00:01:20 "
                                "SessionEndTime 2024-01-01 00:01:20    11")
    assert {r.word for r in rd.above(totals).collect()} == {"old", "word"}
    assert {r.word for r in rd.above(rd.latest_sessions(sessions)).collect()} == {"word"}
    assert {(r.word, r.window_start) for r in rd.above(windows).collect()} == {("old", at(120000)),
                                                                               ("word", at(60000))}
    hist = {(r.word, r.session_start): r.is_latest for r in rd.session_alert_history(sessions).collect()}
    assert hist == {("word", at(80001)): True, ("old", at(120000)): False}


def test_alert_crossing_time(words):
    got = {r.word: (r.crossed_at, r.cnt) for r in tr.total_alert_crossings(words).collect()}
    assert got == {"word": (at(80001), 17), "old": (at(120000), 12)}


def test_window_report_text(words, spark):
    windows = cnt.tumbling_count(words).where(F.col("word") == "word")
    line = windows.select(rd.window_report(F.col("word"), F.col("window_start"), F.col("cnt")).alias("r")) \
        .orderBy("r").first().r
    assert line == "Windowed Thread Count of 'word' @ time 2024-01-01 00:00:00 is 5"
