"""Jobs over the test tables, compared with the plain-Python model.

Runs on the small table set with nulls, repeated rows and repeated keys, and
on the smallest scale of the regular tables.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from tests import model
from wordtide.plans import counting, ingest, insights

SETS = ["odd", "sf0.001"]


def naive(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


@pytest.fixture(scope="module", params=SETS)
def table_set(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, model.load(f"{root}/line_records.parquet")


def test_word_totals(spark, table_set):
    root, rows = table_set
    got = {r.word: r.cnt for r in counting.word_totals(spark, root).collect()}
    assert got == model.totals(rows)


def test_windows_and_hours(spark, table_set):
    root, rows = table_set
    got = {(r.word, r.window_start): r.cnt for r in counting.word_window_counts(spark, root).collect()}
    assert got == {(w, naive(s)): n for (w, s), n in model.windows(rows).items()}
    hours = {(r.word, r.window_start): r.cnt for r in counting.hourly_word_counts(spark, root).collect()}
    assert hours == {(w, naive(s)): n for (w, s), n in model.windows(rows, 3600).items()}


def test_sessions_and_latest(spark, table_set):
    root, rows = table_set
    expected = {(w, naive(s)): (naive(e), n) for (w, s), (e, n) in model.sessions(rows).items()}
    got = {(r.word, r.session_start): (r.session_end, r.cnt)
           for r in counting.word_session_counts(spark, root).collect()}
    assert got == expected
    latest = {r.word: (r.session_start, r.session_end, r.cnt) for r in counting.latest_sessions(spark, root).collect()}
    assert latest == {w: (naive(s), naive(e), n) for w, (s, e, n) in model.latest_sessions(rows).items()}
    alerts = {r.word for r in counting.session_alerts(spark, root).collect()}
    assert alerts == {w for w, (_, _, n) in model.latest_sessions(rows).items() if n > 10}


def test_top_words(spark, table_set):
    root, rows = table_set
    ranked = sorted(model.totals(rows).items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:100]
    got = [(r.rank, r.word, r.cnt) for r in insights.top_words(spark, root).orderBy("rank").collect()]
    assert got == [(i + 1, w, n) for i, (w, n) in enumerate(ranked)]


def test_first_last_seen_and_growth(spark, table_set):
    root, rows = table_set
    occ = model.occurrences(rows)
    per = defaultdict(list)
    for w, ts in occ:
        per[w].append(ts)
    expected = {w: (naive(min(t)), naive(max(t)), len({x.date() for x in t}), len(t)) for w, t in per.items()}
    got = {r.word: (r.first_seen, r.last_seen, r.active_days, r.cnt)
           for r in insights.word_first_last_seen(spark, root).collect()}
    assert got == expected
    first_day = {w: min(t).date() for w, t in per.items()}
    days = sorted({ts.date() for _, ts in occ})
    growth = {r.day: (r.active_words, r.new_words, r.cumulative_words, r.tokens)
              for r in insights.vocabulary_growth_daily(spark, root).collect()}
    assert growth == {d: (len({w for w, ts in occ if ts.date() == d}),
                          sum(1 for v in first_day.values() if v == d),
                          sum(1 for v in first_day.values() if v <= d),
                          sum(1 for _, ts in occ if ts.date() == d)) for d in days}


def test_source_totals_and_retry_free(spark, table_set):
    root, rows = table_set
    expected = defaultdict(int)
    for r in model.kept(rows):
        src = None if r["key"] is None else r["key"].decode("utf-8", "replace")
        for w in model.tokens(model.line(r)):
            expected[(src, w)] += 1
    got = {(r.source, r.word): r.cnt for r in counting.source_word_totals(spark, root).collect()}
    assert got == dict(expected)
    first = {}
    for r in model.kept(rows):
        k = (r["topic"], r["partition"], r["key"], r["value"], r["timestamp"])
        if k not in first or r["offset"] < first[k]["offset"]:
            first[k] = r
    free = defaultdict(int)
    for r in first.values():
        for w in model.tokens(model.line(r)):
            free[w] += 1
    assert {r.word: r.cnt for r in counting.retry_free_word_totals(spark, root).collect()} == dict(free)


def test_quarantine_and_decode_partition_the_records(spark, table_set):
    root, rows = table_set
    distinct = model.distinct(rows)
    bad = {(r["partition"], r["offset"]): ("null_value" if r["value"] is None else "no_timestamp")
           for r in distinct if r["value"] is None or r["timestamp"] < model.EPOCH}
    got = {(r.partition, r.offset): r.reason for r in ingest.quarantine_bad_records(spark, root).collect()}
    assert got == bad
    decoded = {(r.partition, r.offset): r.value for r in ingest.decode_records(spark, root).collect()}
    assert decoded == {(r["partition"], r["offset"]): r["value"].decode("utf-8", "replace")
                       for r in model.kept(rows)}
    assert not set(decoded) & set(got)
    assert len(decoded) + len(got) == len(distinct)


def test_validation_summary(spark, table_set):
    root, rows = table_set
    distinct = model.distinct(rows)
    got = {r.partition: r.asDict() for r in ingest.record_validation_summary(spark, root).collect()}
    for p in {r["partition"] for r in rows}:
        recs = [r for r in distinct if r["partition"] == p]
        groups = defaultdict(int)
        for r in recs:
            groups[(r["key"], r["value"], r["timestamp"])] += 1

        def invalid(v):
            try:
                v.decode("utf-8")
                return False
            except UnicodeDecodeError:
                return True
        g = got[p]
        assert g["rows"] == sum(1 for r in rows if r["partition"] == p)
        assert g["records"] == len(recs)
        assert g["null_values"] == sum(1 for r in recs if r["value"] is None)
        assert g["empty_values"] == sum(1 for r in recs if r["value"] == b"")
        assert g["invalid_utf8"] == sum(1 for r in recs if r["value"] is not None and invalid(r["value"]))
        assert g["no_timestamp"] == sum(1 for r in recs if r["timestamp"] < model.EPOCH)
        assert g["retries"] == sum(n - 1 for n in groups.values())
        assert (g["min_offset"], g["max_offset"]) == (min(r["offset"] for r in recs), max(r["offset"] for r in recs))


def test_lateness_and_gaps(spark, table_set):
    root, rows = table_set
    by_part = defaultdict(list)
    for r in model.distinct(rows):
        by_part[r["partition"]].append(r)
    expected_late, expected_gaps = {}, set()
    for p, recs in by_part.items():
        recs.sort(key=lambda r: r["offset"])
        offs = [r["offset"] for r in recs]
        expected_gaps |= {(p, a + 1, b - 1, b - a - 1) for a, b in zip(offs, offs[1:]) if b > a + 1}
        top = None
        for r in recs:
            if r["timestamp"] < model.EPOCH:
                continue
            late = 0 if top is None else max(0, (top - r["timestamp"]) // dt.timedelta(milliseconds=1))
            bucket = ("on_time" if late == 0 else "under_1m" if late < 60_000 else "under_1h" if late < 3_600_000
                      else "under_1d" if late < 86_400_000 else "over_1d")
            n, m = expected_late.get((p, bucket), (0, 0))
            expected_late[(p, bucket)] = (n + 1, max(m, late))
            top = r["timestamp"] if top is None else max(top, r["timestamp"])
    got = {(r.partition, r.bucket): (r.records, r.max_lateness_ms)
           for r in ingest.late_record_profile(spark, root).collect()}
    assert got == expected_late
    gaps = {(r.partition, r.gap_start, r.gap_end, r.missing) for r in ingest.offset_gaps(spark, root).collect()}
    assert gaps == expected_gaps


def _changelog_model(root):
    rows = model.distinct(model.load(f"{root}/count_changelog.parquet"))
    valid = [r for r in rows if r["value"] is None or (len(r["value"]) == 8 and r["value"][0] < 0x80)]
    latest = {}
    for r in valid:
        if r["key"] not in latest or r["offset"] > latest[r["key"]]["offset"]:
            latest[r["key"]] = r
    return rows, {k.decode("utf-8", "replace"): (int.from_bytes(r["value"], "big", signed=True), r["partition"])
                  for k, r in latest.items() if r["value"] is not None}


def test_monitors(spark, table_set):
    root, rows = table_set
    watch = model.load(f"{root}/watch_words.parquet")
    totals = model.totals(rows)
    got = {r.watch_id: (r.word, r.cnt, r.alert) for r in counting.total_lookup_monitor(spark, root).collect()}
    expected = {}
    for w in watch:
        if w["kind"] != "total":
            continue
        word = model.clean_word(w["word"])
        c = totals.get(word) if word is not None else None
        limit = 10 if w["threshold"] is None else w["threshold"]
        expected[w["watch_id"]] = (word, c, c is not None and c > limit)
    assert got == expected
    latest = model.latest_sessions(rows)
    got_s = {r.watch_id: (r.word, r.cnt) for r in counting.latest_session_monitor(spark, root).collect()}
    exp_s = {w["watch_id"]: (model.clean_word(w["word"]), latest[model.clean_word(w["word"])][2])
             for w in watch if w["kind"] == "session" and model.clean_word(w["word"]) in latest}
    assert got_s == exp_s
    windows = model.windows(rows)
    got_w = {(r.watch_id, r.window_start): r.cnt for r in counting.window_range_monitor(spark, root).collect()}
    exp_w = {}
    for w in watch:
        word = model.clean_word(w["word"])
        if w["kind"] != "window" or word is None:
            continue
        for (ww, s), n in windows.items():
            if ww == word and (w["range_from"] is None or s >= w["range_from"]) \
                    and (w["range_to"] is None or s <= w["range_to"]):
                exp_w[(w["watch_id"], naive(s))] = n
    assert got_w == exp_w
