"""A plain-Python model of the service's semantics, used as the expected side of tests.

It follows the written rules directly (one record per id, UTF-8 with
replacement, Unicode lower-casing, Unicode word characters, the leading empty
token, chained sessions) with no attempt at efficiency.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import regex

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)
WORD = regex.compile(r"[\p{Alphabetic}\p{Mn}\p{Mc}\p{Me}\p{Nd}\p{Pc}‌‍]+")


def tokens(line: str, keep_empty: bool = True) -> list[str]:
    runs = WORD.findall(line)
    if keep_empty and (line == "" or (runs and not WORD.match(line))):
        return ["", *runs]
    return runs


def load(path: str) -> list[dict]:
    rows = pq.read_table(path).to_pylist()
    for r in rows:
        for k in ("timestamp", "commit_time", "requested_at", "range_from", "range_to"):
            if r.get(k) is not None and r[k].tzinfo is None:
                r[k] = r[k].replace(tzinfo=UTC)
    return rows


def distinct(rows: list[dict]) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def kept(rows: list[dict]) -> list[dict]:
    return [r for r in distinct(rows) if r["value"] is not None and r["timestamp"] >= EPOCH]


def line(r: dict) -> str:
    return r["value"].decode("utf-8", "replace").lower()


def occurrences(rows: list[dict]) -> list[tuple[str, dt.datetime]]:
    return [(w, r["timestamp"]) for r in kept(rows) for w in tokens(line(r))]


def totals(rows) -> dict[str, int]:
    out: dict[str, int] = defaultdict(int)
    for w, _ in occurrences(rows):
        out[w] += 1
    return dict(out)


def window_start(ts: dt.datetime, seconds: int = 60) -> dt.datetime:
    micros = (ts - EPOCH) // dt.timedelta(microseconds=1)
    size = seconds * 1_000_000
    return EPOCH + dt.timedelta(microseconds=micros - micros % size)


def windows(rows, seconds: int = 60) -> dict[tuple[str, dt.datetime], int]:
    out: dict = defaultdict(int)
    for w, ts in occurrences(rows):
        out[(w, window_start(ts, seconds))] += 1
    return dict(out)


def sessionize(times: list[dt.datetime], gap_ms: int = 20_000):
    times = sorted(times)
    out = []
    start = prev = times[0]
    n = 1
    for t in times[1:]:
        if (t - prev) > dt.timedelta(milliseconds=gap_ms):
            out.append((start, prev, n))
            start, n = t, 0
        n += 1
        prev = t
    out.append((start, prev, n))
    return out


def sessions(rows) -> dict[tuple[str, dt.datetime], tuple[dt.datetime, int]]:
    by_word: dict = defaultdict(list)
    for w, ts in occurrences(rows):
        by_word[w].append(ts)
    return {(w, s): (e, n) for w, ts in by_word.items() for s, e, n in sessionize(ts)}


def latest_sessions(rows) -> dict[str, tuple[dt.datetime, dt.datetime, int]]:
    out = {}
    for (w, s), (e, n) in sessions(rows).items():
        if w not in out or s > out[w][0]:
            out[w] = (s, e, n)
    return out


def clean_word(word):
    return None if word is None else regex.sub(r"^\s+|\s+$", "", word).lower()
