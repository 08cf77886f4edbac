"""Phrases, session gaps, alert sources, written reports and topic options, against plain definitions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from tests import model
from wordtide.plans import counting, insights
from wordtide.sources.topic import RECORD_SCHEMA
from wordtide.streaming.service import CountingService


@pytest.fixture(scope="module")
def table(data_dir):
    root = f"{data_dir}/odd"
    return root, model.load(f"{root}/line_records.parquet")


def test_phrase_counts(spark, table):
    root, rows = table
    expected, first, second = Counter(), Counter(), Counter()
    for r in model.kept(rows):
        tokens = model.tokens(model.line(r), keep_empty=False)
        expected.update(zip(tokens, tokens[1:]))
        first.update(tokens[:-1])
        second.update(tokens[1:])
    n = sum(expected.values())
    got = {(r.word, r.next_word): r for r in insights.phrase_counts(spark, root).collect()}
    assert {pair: r.cnt for pair, r in got.items()} == expected
    assert all(r.lift == pytest.approx(r.cnt * n / (first[a] * second[b])) for (a, b), r in got.items())


def test_session_gaps(spark, table):
    root, rows = table
    times = defaultdict(list)
    for word, ts in model.occurrences(rows):
        times[word].append(ts)
    for got in counting.session_gap_sensitivity(spark, root).collect():
        by_word = [model.sessionize(ts, got.gap_seconds * 1000) for ts in times.values()]
        sessions = [s for found in by_word for s in found]
        assert (got.sessions, got.single_sessions) == (len(sessions), sum(n == 1 for _, _, n in sessions))
        assert got.max_cnt == max(n for _, _, n in sessions)
        assert got.longest_ms == max((end - start) // dt.timedelta(milliseconds=1) for start, end, _ in sessions)
        assert got.alert_words == sum(found[-1][2] > 10 for found in by_word)


def test_alert_sources(spark, table):
    root, rows = table
    alerts = {w: s for w, s in model.latest_sessions(rows).items() if s[2] > 10}
    records, counts = Counter(), Counter()
    for r in model.kept(rows):
        source = None if r["key"] is None else r["key"].decode("utf-8", "replace")
        for word, n in Counter(model.tokens(model.line(r))).items():
            if word in alerts and alerts[word][0] <= r["timestamp"] <= alerts[word][1]:
                records[word, source] += 1
                counts[word, source] += n
    got = counting.session_alert_sources(spark, root).collect()
    assert {(r.word, r.source): (r.records, r.cnt) for r in got} == {k: (records[k], counts[k]) for k in counts}
    assert len(got) == len(counts)


def test_report_lines_are_written_in_order(spark, table, tmp_path):
    root, _ = table
    path = str(tmp_path / "lines")
    rows = counting.window_range_monitor(spark, root, path).orderBy("watch_id", "window_start").collect()
    assert [r.value for r in spark.read.text(path).collect()] == [r.report for r in rows]


class Reader:
    """Stands in for Spark's stream reader, which needs a broker, and notes what it is told."""

    def __init__(self):
        self.told = {}

    def format(self, name):
        self.told["format"] = name
        return self

    def option(self, key, value):
        self.told[key] = value
        return self

    def load(self):
        return self

    def select(self, columns):
        self.told["columns"] = columns
        return self


def test_service_follows_a_topic(monkeypatch):
    reader = Reader()
    session = type("Session", (), {"readStream": reader})()
    monkeypatch.setattr("wordtide.streaming.service.prepare", lambda spark: spark)
    monkeypatch.setattr("wordtide.streaming.service.word_stream", lambda records: records)
    CountingService(session, "lines", "unused", source_format="kafka",
                    options={"kafka.bootstrap.servers": "broker:9092"})._words()
    assert reader.told == {"format": "kafka", "subscribe": "lines", "startingOffsets": "earliest",
                           "includeHeaders": "true", "kafka.bootstrap.servers": "broker:9092",
                           "columns": RECORD_SCHEMA.names}
