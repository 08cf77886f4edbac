"""Approximate and analytic jobs checked against exact values from the model."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from tests import model
from wordtide.plans import insights

SETS = ["odd", "sf0.001"]


@pytest.fixture(scope="module", params=SETS)
def table_set(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, model.load(f"{root}/line_records.parquet")


def naive(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_distinct_estimates(spark, table_set):
    root, rows = table_set
    occ = model.occurrences(rows)
    got = insights.approx_distinct_words(spark, root).first()
    exact = len({w for w, _ in occ})
    assert got.tokens == len(occ)
    assert abs(got.words_est - exact) <= 0.02 * exact
    per = defaultdict(set)
    for w, ts in occ:
        per[naive(model.window_start(ts))].add(w)
    est = {r.window_start: r.words_est for r in insights.approx_distinct_words_per_window(spark, root).collect()}
    assert set(est) == set(per)
    assert all(abs(est[k] - len(v)) <= 0.1 * len(v) for k, v in per.items())


def test_heavy_hitters(spark, table_set):
    root, rows = table_set
    totals = model.totals(rows)
    n = sum(totals.values())
    got = {r.word: r.est_cnt for r in insights.approx_heavy_hitters(spark, root).collect()}
    assert {w for w, c in totals.items() if c >= 0.01 * n} <= set(got)
    assert all(totals[w] >= 0.005 * n and abs(e - totals[w]) <= 0.001 * n for w, e in got.items())


def test_watch_totals_never_low(spark, table_set):
    root, rows = table_set
    totals = model.totals(rows)
    n = sum(totals.values())
    watch = [w for w in model.load(f"{root}/watch_words.parquet") if w["kind"] == "total"]
    got = {r.watch_id: (r.word, r.est_cnt) for r in insights.approx_watch_totals(spark, root).collect()}
    assert set(got) == {w["watch_id"] for w in watch}
    close = 0
    for w in watch:
        word, est = got[w["watch_id"]]
        assert word == model.clean_word(w["word"])
        if word is None:
            assert est is None
            continue
        exact = totals.get(word, 0)
        assert est >= exact
        close += est <= exact + 0.001 * n
    assert close >= 0.99 * sum(1 for w in watch if w["word"] is not None)


def test_session_quantiles(spark, table_set):
    root, rows = table_set
    sizes = sorted(n for (_, _), (_, n) in model.sessions(rows).items())
    got = insights.approx_session_count_quantiles(spark, root).first()
    assert got.sessions == len(sizes) and got.max_cnt == sizes[-1]
    s = len(sizes)
    for q, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        lo, hi = sizes.index(v), len(sizes) - 1 - sizes[::-1].index(v)
        assert lo <= (q + 0.01) * s and hi + 1 >= (q - 0.01) * s


def test_trend_score_matches_sequential_definition(spark, table_set):
    root, rows = table_set
    per = defaultdict(list)
    for (w, s), n in model.windows(rows).items():
        per[w].append((s, n))
    expected = {}
    for w, items in per.items():
        score, prev = 0.0, None
        for s, n in sorted(items):
            score = n + (score * 0.5 ** ((s - prev).total_seconds() / 600) if prev else 0.0)
            expected[(w, naive(s))] = score
            prev = s
    got = {(r.word, r.window_start): r.score for r in insights.word_trend_ewma(spark, root).collect()}
    assert set(got) == set(expected)
    assert all(math.isclose(got[k], v, rel_tol=1e-9) for k, v in expected.items())


def test_anomalies(spark, table_set):
    root, rows = table_set
    t0, t1 = dt.datetime(2026, 4, 6, tzinfo=dt.timezone.utc), dt.datetime(2026, 4, 13, tzinfo=dt.timezone.utc)
    train = defaultdict(list)
    wins = model.windows(rows)
    for (w, s), n in wins.items():
        if t0 <= s < t1:
            train[w].append(n)
    expected = set()
    for (w, s), n in wins.items():
        if s >= t1 and n > 10:
            xs = train.get(w, [])
            m = sum(xs) / 10080
            var = sum(x * x for x in xs) / 10080 - m * m
            if n > m + 3 * math.sqrt(max(var, 0.0)):
                expected.add((w, naive(s)))
    got = {(r.word, r.window_start) for r in insights.window_count_anomalies(spark, root).collect()}
    assert got == expected


def test_forecast_beats_previous_minute(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = model.load(f"{root}/line_records.parquet")
    wins = model.windows(rows)
    got = insights.next_window_forecast(spark, root).collect()
    assert got and all(r.predicted >= 0 for r in got)
    err = prev_err = 0.0
    for r in got:
        s = r.window_start.replace(tzinfo=dt.timezone.utc)
        actual = wins.get((r.word, s), 0)
        err += abs(r.predicted - actual)
        prev_err += abs(wins.get((r.word, s - dt.timedelta(minutes=1)), 0) - actual)
    assert err <= prev_err
