"""Streaming jobs fed one file per micro-batch, compared with the batch counts.

Times are milliseconds after 2024-01-01 00:00:00 UTC; each file of the input
folder is one micro-batch.
"""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import at
from wordtide.operators import counts as cnt
from wordtide.operators import readers as rd
from wordtide.operators import tokens as tok
from wordtide.plans.streams import totals_with_restarts
from wordtide.sources.topic import read_records
from wordtide.streaming.service import CountingService

ARROW_SCHEMA = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
    ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
    ("headers", pa.list_(pa.struct([("key", pa.string()), ("value", pa.binary())]))),
])

BATCHES = [
    [(0, "Word word, WORD!"), (20000, "word other"), (60000, "word")],
    [(40000, "word")],
    [*[(80001, "word ")] * 11, (119999, " other"), *[(120000, "ten ")] * 10,
     *[(120000, "old ")] * 11, (150000, "old")],
]
# Three days later: the watermark moves; then a record far too late for windows.
LATER = [[(259200000, "tick")], [(259200001, "tick")], [(10000, "word")]]


def write_batches(folder, batches, first_offset=0, first_file=0):
    offset = first_offset
    for i, batch in enumerate(batches):
        rows = []
        for ms, text in batch:
            when = at(ms).replace(tzinfo=dt.timezone.utc)
            rows.append({"key": b"src-1", "value": text.encode(), "topic": "text-lines-in", "partition": 0,
                         "offset": offset, "timestamp": when, "timestampType": 0, "headers": None})
            offset += 1
        # Repeat the first row of every batch: a repeated delivery of one record.
        rows.append(dict(rows[0]))
        path = f"{folder}/batch-{first_file + i:03d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema=ARROW_SCHEMA), path)
        stamp = 1_700_000_000 + first_file + i
        os.utime(path, (stamp, stamp))
    return offset


@pytest.fixture()
def topic(tmp_path):
    folder = tmp_path / "topic"
    folder.mkdir()
    return str(folder)


def test_stream_equals_batch(spark, topic, tmp_path):
    write_batches(topic, BATCHES)
    svc = CountingService(spark, topic, str(tmp_path / "svc"), files_per_trigger=1).start().await_all()
    words = tok.words(read_records(spark, topic))
    assert sorted(svc.totals_view().collect()) == sorted(cnt.running_count(words).collect())
    assert sorted(svc.windows_view().collect()) == sorted(cnt.tumbling_count(words).collect())
    assert sorted(svc.sessions_view().collect()) == sorted(cnt.session_count(words).collect())
    latest = {r.word: r.cnt for r in rd.latest_sessions(svc.sessions_view()).collect()}
    assert latest["word"] == 11


def test_restart_and_late_data(spark, topic, tmp_path):
    folder = str(tmp_path / "svc")
    next_offset = write_batches(topic, BATCHES)
    CountingService(spark, topic, folder, files_per_trigger=1).start().await_all()
    write_batches(topic, LATER, first_offset=next_offset, first_file=len(BATCHES))
    svc = CountingService(spark, topic, folder, files_per_trigger=1).start().await_all()
    totals = {r.word: r.cnt for r in svc.totals_view().collect()}
    assert totals["word"] == 18 and totals["tick"] == 2
    windows = {(r.word, r.window_start): r.cnt for r in svc.windows_view().collect()}
    assert windows[("word", at(0))] == 5
    sessions = {(r.word, r.session_start): r.cnt for r in svc.sessions_view().collect()}
    assert sessions[("word", at(0))] == 6 and ("word", at(10000)) not in sessions


def test_restarted_totals_equal_one_run(spark, topic, tmp_path):
    write_batches(topic, BATCHES + LATER)
    got = totals_with_restarts(spark, topic, str(tmp_path / "restart"), stop_after_batches=(1, 3))
    expected = cnt.running_count(tok.words(read_records(spark, topic)))
    assert sorted(got.collect()) == sorted(expected.collect())
