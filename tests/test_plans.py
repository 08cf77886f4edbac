"""Steps that must stay light on large topics, seen in their plans."""

from pyspark.sql import functions as F

from wordtide.operators import slots
from wordtide.operators.counts import session_count
from wordtide.operators.records import arrivals
from wordtide.operators.spelling import nearest_words
from wordtide.plans import counting

from .conftest import at, record


def plan_of(rows, capsys) -> str:
    capsys.readouterr()
    rows.explain()
    return capsys.readouterr().out


def test_far_words_take_the_best_of_a_block_without_listing_pairs(spark, capsys):
    words = spark.createDataFrame([("zzzzzzzz",)], "word string")
    known = spark.createDataFrame([("abcd", 3), ("abcz", 1), ("", 9)], "word string, cnt long")
    nearest = nearest_words(words, known)
    assert "array_min" in plan_of(nearest, capsys)
    assert [tuple(r) for r in nearest.collect()] == [("zzzzzzzz", "abcz", 7, 1)]


def topic(make_records, folder) -> str:
    """A folder with a topic of two partitions; its lines are made up for the test."""
    lines = [("b a a", 0), ("a", 15_000), ("c, a", 40_000), ("b", 90_000)]
    rows = [record(line, ms, partition=p, offset=i) for p in (0, 1) for i, (line, ms) in enumerate(lines)]
    make_records(rows).write.parquet(f"{folder}/line_records.parquet")
    return str(folder)


def moves_by_word(rows, capsys) -> int:
    return plan_of(rows, capsys).count("hashpartitioning(word#")


def test_sessions_move_words_once(spark, make_records, capsys, tmp_path, monkeypatch):
    monkeypatch.setattr(slots, "LEAST_TOGETHER", 1)     # several tasks for a small topic
    sessions = counting.word_session_counts(spark, topic(make_records, tmp_path))
    assert moves_by_word(sessions, capsys) == 1
    found = sorted((r["word"], r["session_start"], r["session_end"], r["cnt"]) for r in sessions.collect())
    assert found == [("a", at(0), at(15_000), 6), ("a", at(40_000), at(40_000), 2), ("b", at(0), at(0), 2),
                     ("b", at(90_000), at(90_000), 2), ("c", at(40_000), at(40_000), 2)]


def test_arrived_records_are_dealt_evenly(spark, make_records):
    base = make_records([record("a")]).drop("partition", "offset")
    records = spark.range(1 << 15).selectExpr("CAST(id % 2 AS INT) AS partition", "id DIV 2 AS offset").crossJoin(base)
    arrived = arrivals(records, [], "value", tasks=4)
    assert [r["count"] for r in arrived.groupBy(F.spark_partition_id()).count().collect()] == [1 << 13] * 4


def test_a_large_topic_is_not_held_in_memory_to_deal_its_records(spark, make_records):
    records = make_records([record("a b", ms=i, offset=i) for i in range(4)])
    arrived = arrivals(records, [], "value", tasks=1000)
    assert arrived.rdd.getNumPartitions() == 200
    assert sorted(r["offset"] for r in arrived.collect()) == [0, 1, 2, 3]


def test_sessions_are_chained_in_smaller_tasks_than_records(spark, make_records, monkeypatch):
    monkeypatch.setattr(slots, "tasks_for", lambda records: 3)
    sessions = slots.topic_sessions(make_records([record("a b c", ms=i, offset=i) for i in range(4)]))
    assert sessions.rdd.getNumPartitions() == 6
    assert sorted((r["word"], r["cnt"]) for r in sessions.collect()) == [("a", 4), ("b", 4), ("c", 4)]


def test_longer_gaps_chain_sessions_where_the_words_are(spark, make_records, capsys, tmp_path, monkeypatch):
    monkeypatch.setattr(slots, "LEAST_TOGETHER", 1)
    gaps = counting.session_gap_sensitivity(spark, topic(make_records, tmp_path))
    assert moves_by_word(gaps, capsys) == 1
    assert {r["gap_seconds"]: r["sessions"] for r in gaps.collect()} == {10: 6, 20: 5, 60: 4}
