"""The corpus pipeline on a small table with odd rows made up for the test."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from wordtide.llm import copies, mixing, overlap, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string"


def prose(seed, n=80):
    return " ".join(f"word{i}" for i in np.random.default_rng(seed).integers(0, 500, n))


@pytest.fixture(scope="module")
def rows():
    near = prose(1) + " end"
    texts = [(1, prose(1)), (2, near), (3, prose(3)), (3, near), (3, prose(4)), (None, prose(5)), (None, prose(6)),
             (None, prose(6)), (7, prose(7)), (7, prose(7)), (8, None), (9, ""), (10, "grumbleknob " + prose(8))]
    return [(i, t, "en", None if i == 7 else "web", 0, "x") for i, t in texts]


def test_rows_go_by_id_and_text(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    once = copies.without_exact_copies(docs)
    texts = Counter(r.text or "" for r in once.collect())
    assert texts == Counter({r[1] or "" for r in rows})
    left = [r.text for r in overlap.without_similar(once).collect()]
    assert len({prose(1), rows[1][1]} & set(left)) == 1 and {prose(3), prose(4), prose(5), prose(6)} <= set(left)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} <= set(rows)
    taken = mixing.mix_sources(docs).selectExpr("sum(taken)").first()[0]
    assert abs(sum(len((r.text or "").split()) for r in mixed.collect()) - taken) <= 81


def test_pipeline_keeps_clean_texts_once(spark, rows, tmp_path, monkeypatch):
    harmless = [f"word{i}" for i in range(400)]
    model = toxicity.fit_words(["grumbleknob"], harmless, ["grumbleknob", *harmless])    # a made-up insult
    model.scale = np.array([10.0, 0, 0, 0])
    monkeypatch.setattr(toxicity, "train_on_labels", lambda docs, labels: model)
    for name, table in (("full", rows), ("empty", [])):
        spark.createDataFrame(table, SCHEMA).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
    got = corpus_pipeline.run(spark, f"{tmp_path}/full").collect()
    assert all(r.round_trip for r in got)
    assert {r.doc_id for r in got} >= {7, None, 3} and 10 not in {r.doc_id for r in got}
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
