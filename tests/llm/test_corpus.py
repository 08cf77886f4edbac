"""The corpus operators against plain definitions, on small tables with odd rows made up for the tests."""

import hashlib
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wordtide.llm import (archives, copies, fingerprints, mixing, overlap, personal, pieces, quality,
                          sharding, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long"
WORDS = [f"w{i}" for i in range(400)]


def text_of(seed, n=60):
    rng = np.random.default_rng(seed)
    return " ".join(WORDS[i] for i in rng.integers(0, len(WORDS), n))


def edit(text, seed, changes):
    words = text.split(" ")
    for i in np.random.default_rng(seed).integers(0, len(words), changes):
        words[i] = f"x{seed}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    base, other = text_of(1), text_of(2, 300)
    texts = [None, "", "  \t", "Ab c", "ab C", "ÄB", "äb", "one two three four", base, base.upper(), base]
    texts += [edit(base, i, 1 + i % 4) for i in range(20)] + [edit(other, i, 5 * (i % 6)) for i in range(20)]
    texts += [text_of(i) for i in range(10, 20)] + ["y" * 30_000, "日本語 ▁ \U0001F600\x00 a  b "]
    return [(i, t, "en", f"s{i % 3}" if i % 7 else None, 0, 5) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_copies(docs, rows, empty):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(lower(text), []).append(i)
    expected = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
                for t, g in groups.items() for i in g}
    assert {r[0]: tuple(r[1:]) for r in copies.exact_copies(docs).collect()} == expected
    assert copies.without_exact_copies(docs).count() == len(groups)
    assert copies.exact_copies(empty).count() == 0


def test_rows_without_an_id_or_with_a_repeated_one_go_by_their_text(spark, monkeypatch):
    harmless = ["clean", "copied", "other", "a"]
    model = toxicity.fit_words(["grumbleknob"], harmless, ["grumbleknob", *harmless])    # a made-up insult
    model.scale = np.array([10.0, 0, 0, 0])
    rows = [(None, "a grumbleknob"), (None, "clean"), (1, "Copied"), (2, "copied"), (None, "copied"),
            (1, "other"), (3, "grumbleknob"), (3, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(toxicity, "train_on_labels", lambda docs, labels: model)
    left = {tuple(r) for r in toxicity.without_toxic(table, table).collect()}
    assert left == {r for r in rows if "grumbleknob" not in (r[1] or "")}
    left = {tuple(r) for r in copies.without_exact_copies(table).collect()}
    assert left == set(rows) - {(1, "Copied"), (None, "copied")}


def test_similar_documents_equal_brute_force(docs, rows, empty):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(text) for i, text, *_ in rows}
    component = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = sorted((component[a], component[b]))[::-1]
            component = {i: new if c == old else c for i, c in component.items()}
    got = {r[0]: (r[1], r[2]) for r in overlap.similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), component[i]) for i in sets}
    assert overlap.similar_documents(empty).count() == 0


def test_similar_sets_share_the_signatures_that_both_require():
    parts = np.r_[np.uint64(0), overlap._parts(9)[0]]
    large = np.sort(np.r_[parts, parts + np.uint64(1), parts[:1000 - 2 * len(parts)] + np.uint64(2)])
    # A quarter is left out, one from each of the first parts: the worst place for differences.
    small = np.setdiff1d(large, parts[:250])
    found = []
    for shingles in (large, small):
        sums = np.concatenate([[np.uint64(0)], np.cumsum(overlap.mix(shingles), dtype=np.uint64)])
        found.append(overlap.signatures(shingles, sums, 9))
    (a, least_a), (b, least_b) = found
    assert overlap.linked(len(large), len(small), len(small))
    assert len(np.intersect1d(a, b)) >= max(least_a, least_b)


def test_texts_that_only_share_a_passage_are_not_sent_to_be_compared(spark):
    passage = text_of(3, 60)
    texts = [f"{passage} {text_of(40 + i, 90)}" for i in range(3)]
    texts.append(edit(texts[0], 7, 3))      # the only one like another
    sets = list(overlap.shingle_sets([text.encode() for text in texts]))
    outlines = spark.createDataFrame([(i, len(s), overlap.outline(s).tobytes()) for i, s in enumerate(sets)],
                                     "set long, n_shingles long, outline binary")
    step = spark.createDataFrame([(step, i) for step in (1, 2) for i in range(4 - step)], "step long, set long")
    visitors = spark.createDataFrame([(1, 3), (1, 1), (2, 2)], "step long, set long")
    hosts, guests = overlap.promising(step, visitors, outlines)
    assert [tuple(r) for r in hosts.collect()] == [(1, 0)]
    assert [tuple(r) for r in guests.collect()] == [(1, 3)]


def test_outlines_travel_in_larger_blocks_than_texts(spark, monkeypatch):
    host = spark.range(3000).selectExpr("1L AS family", "id AS set", "true AS joined", "0L AS part")
    guests = spark.range(3000, 5000).selectExpr("2L AS family", "id AS set", "true AS joined", "0L AS part")
    sizes = spark.createDataFrame([(1, 1, 3000), (2, 1, 2000)], "family long, parts long, size long")
    pairs = spark.createDataFrame([(1, 2)], "a long, b long")
    monkeypatch.setattr("wordtide.llm.overlap.saved", lambda rows, name: rows)
    hosts, visitors = overlap.visits(host.unionByName(guests), pairs, sizes, overlap.OUTLINES)
    assert (hosts.count(), visitors.count()) == (3000, 2000)      # each set is sent once

    # Alike in pairs (i, 10 + i): what may be linked meets, in steps no larger than texts allow.
    monkeypatch.setattr(overlap, "BLOCK", 2)
    marks = [overlap.outline(next(overlap.shingle_sets([text_of(i, 40).encode()]))).tobytes() for i in range(7)]
    rows = [(5, side, 10 * side + i, 36, marks[i]) for side in (0, 1) for i in range(7)]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["step", "side", "set", "n", "outline"])
    steps = {}
    for found in overlap._promising(iter([batch])):
        for step, side, number in zip(*(c.to_pylist() for c in found.columns)):
            steps.setdefault(step, ([], []))[side].append(number)
    assert len(steps) == 16 and all(len(side) <= 2 for sides in steps.values() for side in sides)
    assert all(any(i in left and 10 + i in right for left, right in steps.values()) for i in range(7))


def test_texts_of_a_million_words_are_compared(spark):
    words = [f"{i:x}" for i in range(1_060_000)]      # their sets share more signatures than 16 bits hold
    texts = [" ".join(words), " ".join(words[:-9]), "a text of its own here"]
    got = overlap.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == {0: 0, 1: 0, 2: 2}


def test_fingerprints_follow_the_next_document(docs, rows, empty):
    got = {r["doc_id"]: r for r in fingerprints.fingerprint_documents(docs).collect()}
    texts = [text or "" for _, text, *_ in rows]
    assert len(got) == len(rows)
    for i, text in enumerate(texts):
        changed = fingerprints.edited(text, texts[(i + 1) % len(texts)])
        assert got[i]["n_chars"] == len(text)
        assert got[i]["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest()
    assert got[8]["fingerprint"] == got[10]["fingerprint"] and got[8]["near_next"] == 1
    assert fingerprints.fingerprint_documents(empty).count() == 0


def test_near_copies_meet_beside_a_smaller_document_unlike_them(spark):
    def near(text, i):      # 200 words, the last ones its own
        return " ".join(text.split(" ")[:-3] + [f"end{i}", "of", "it"])

    # Many texts on one template that are not alike, and near copies of some of them.
    template = text_of(5, 140)
    bases = [f"{template} {text_of(100 + i, 60)}" for i in range(40)]
    texts = bases + [near(text, i) for i, text in enumerate(bases)] + [bases[0], "", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    exact = {r["doc_id"]: r["component_id"] for r in overlap.similar_documents(table).collect()}
    got = {r["doc_id"]: r["near_id"] for r in fingerprints.near_copies(table).collect()}
    assert got == {i: root for i, root in exact.items() if i != root}
    assert got == {40 + i: i for i in range(40)} | {80: 0}


def test_fingerprints_name_the_near_copies(spark, docs, rows, empty):
    got = {r["doc_id"]: r["near_id"] for r in fingerprints.fingerprints_with_copies(docs).collect()}
    shingles = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^ \t-\r]+", lower(text))
        if words:
            shingles[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))}
    root = {i: i for i, *_ in rows}
    for a, b in combinations(sorted(shingles), 2):
        if 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    assert got == root

    # Rows may share an id or have none; every row keeps its own fingerprint.
    odd = spark.createDataFrame([(None, text_of(1)), (None, None), (7, text_of(1)), (7, text_of(3)), (9, text_of(3)),
                                 (9, text_of(3))], "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, r["near_id"] or 0) for r in fingerprints.fingerprints_with_copies(odd).collect())
    assert found == [(0, 0), (0, 0), (7, 7), (7, 7), (9, 7), (9, 7)]
    assert fingerprints.fingerprints_with_copies(empty).count() == 0


def test_likeness_estimates_the_share_of_common_shingles():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 1 << 63, 9000, dtype=np.uint64)
    for common in (0, 1500, 3000, 4500, 6000):
        a, b = values[:6000], values[6000 - common:12000 - common][:6000]
        exact = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        alike = fingerprints.likeness(fingerprints.signature(a), fingerprints.signature(b))
        assert abs(alike - exact) < 0.16      # four standard errors of 128 draws at most


def test_shards_have_gapless_slots_and_grow_into_the_new_one_only(spark, docs, empty):
    many = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"))
    got = sharding.shard_documents(many).collect()
    slots = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 40)
    assert set(slots) == set(range(40)) and max(map(len, slots.values())) < 200
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(docs).count() == docs.count()
    assert sharding.shard_documents(empty).count() == 0


def test_mix_meets_its_targets(docs, empty):
    got = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    by_source = {}
    for r in got:
        assert 0 <= r["taken"] <= 2 * r["size"]
        by_source.setdefault(r["source"], []).append(r)
    weights = dict(zip(sorted(by_source, key=lambda s: (s is None, s or "")), [3, 1, 2, 3]))
    sizes = {s: sum(r["size"] for r in g) for s, g in by_source.items()}
    target, left, open_ = {}, 1.5 * sum(sizes.values()), set(sizes)
    while True:     # stop sources at twice their size until none is above
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > 2 * sizes[s]}
        if not full:
            break
        target |= {s: 2 * sizes[s] for s in full}
        left, open_ = left - sum(2 * sizes[s] for s in full), open_ - full
    target |= {s: level * weights[s] for s in open_}
    for s, group in by_source.items():
        assert group[0]["target"] == pytest.approx(target[s])
        assert abs(sum(r["taken"] for r in group) - target[s]) <= max(r["size"] for r in group)
    assert mixing.mix_sources(empty).count() == 0


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "é" * 9), (6, "u", "x")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = archives.write_archives(table, f"file://{tmp_path}/archive")
    got = {r["page_id"]: r for r in archives.read_archives(index).collect()}
    assert {i: r["refers_to"] for i, r in got.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None, 6: None}
    assert bytes(got[5]["payload"]).decode() == "é" * 9 and got[5]["payload_bytes"] == 18
    assert got[1]["payload_digest"] == got[2]["payload_digest"] and got[1]["payload_bytes"] == 4
    assert archives.read_archives(index.where("page_id = 6")).first()["payload"] == b"x"


def test_pieces_are_the_best_segmentation_and_decode_to_the_text(docs):
    model = pieces.load_pieces(pieces.model_file())
    score = {t: model.score[i] for i, t in enumerate(model.text) if len(t) > 1 or i > 300}

    def best(chunk):      # over all segmentations
        if not chunk:
            return 0.0
        return max([model.byte_score + best(chunk[1:])]
                   + [score[chunk[:n]] + best(chunk[n:]) for n in range(1, len(chunk) + 1) if chunk[:n] in score])

    for word in ("hello", " strange", " 日x", "qqzzj"):
        ids = pieces.segment_long(word.encode(), model)
        assert pieces.segment_all(pa.array([word]), model).to_pylist() == [ids]
        found = sum(model.byte_score if i in model.byte_ids else model.score[i] for i in ids)
        assert found == pytest.approx(best(word.encode()))
    encoded = pieces.encode_corpus(docs).collect()
    assert len(encoded) == docs.count() and all(r["round_trip"] for r in encoded)


def test_entities_match_their_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = np.random.default_rng(3)
    for _ in range(3000):
        text = "".join(rng.choice(list("a1@.-+ 2é"), 30))
        found = personal.find_entities(text)
        assert [s[:2] for s in found if s[2] == "email"] == [m.span() for m in email.finditer(text)]
        assert [s[:2] for s in found if s[2] == "ip"] == \
            [m.span() for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    # Made-up numbers: a card with a right and one with a wrong check digit, and a phone number.
    text = "4111 1111-1111 1111, 4111111111111112 +1 (555) 010-9999"
    assert personal.written(personal.find_entities(text)) == "card:0:19,phone:38:55"


def test_words_that_reveal_an_entity_are_marked(spark, empty):
    filler = " ".join(text_of(i, 400) for i in range(5)).replace("w", "of ")
    texts = [f"{filler} {i} of zanzibar jo@x.org of {i}" for i in range(4)] + [filler, None]
    got = personal.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    row = {r["doc_id"]: r for r in got.collect()}
    at = texts[0].index("zanzibar")
    assert row[0]["n_email"] == 1 and f"term:{at}:{at + 8}" in row[0]["spans"]
    assert row[0]["spans"].count("term") == 1 and row[5]["spans"] == ""
    assert "[REMOVED] [EMAIL] of" in personal.sanitised_text(texts[0], row[0]["spans"])
    assert personal.find_personal_data(empty).count() == 0


def test_revealing_words_are_found_and_marked_all_over_the_text(spark):
    filler = text_of(7, 90)
    # Made-up people: a staff number and a double name, far from the address and more than once.
    texts = [f"QX-4471 {filler} {i} jo@x.org {filler} (Smith-O'Hara), {filler} qx-4471" for i in range(3)]
    texts += [filler] * 40 + ["qx-4471 alone"]
    got = personal.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    row = {r["doc_id"]: r["spans"] for r in got.collect()}
    for i in range(3):
        marked = [texts[i][int(a):int(b)] for kind, a, b in (s.split(":") for s in row[i].split(","))]
        assert marked == ["QX-4471", "jo@x.org", "Smith-O'Hara", "qx-4471"]
    assert not any(row[i] for i in range(3, len(texts)))


def test_copies_of_one_text_do_not_crowd_out_the_others(spark):
    # Made-up texts: plain sentences, and noise of signs and capitals.
    good = [". ".join(" ".join(text_of(50 * i + j, 8).translate(str.maketrans("0123456789", "aeioulnrst")).split())
                      for j in range(6)) + "." for i in range(200)]
    bad = [" ".join(f"#{w.upper()}$%" for w in text_of(i, 40).split()) for i in range(200)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "doc_id long, text string")
    first = table.orderBy(F.xxhash64(F.col("text").cast("binary"))).first()["text"]
    copied = spark.range(1000, 1000 + quality.TRAINING_DOCS).select(F.col("id").alias("doc_id"), F.lit(first).alias("text"))
    kept = {r["doc_id"]: r["kept"] for r in quality.score_quality(table.unionByName(copied)).collect()}
    assert all(kept[i] for i in range(200)) and not any(kept[i] for i in range(200, 400))


def test_quality_and_toxicity_on_held_out_rows(spark, data_dir, empty):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").withColumnRenamed("quality", "good")
    q = quality.score_quality(docs).join(labels, "doc_id").where("good IS NOT NULL")
    assert q.where("kept = (good = 1)").count() > 0.94 * q.count()
    model = toxicity.train_on_labels(docs, labels)
    t = toxicity.score_documents(docs, model).join(labels, "doc_id").where("held_out AND toxic IS NOT NULL")
    hits, false, missed = (t.where(c).count() for c in (
        "predicted = 1 AND toxic = 1", "predicted = 1 AND toxic = 0", "predicted = 0 AND toxic = 1"))
    assert hits > 0.85 * (hits + missed) and false < 0.2 * hits
    plain, spaced = model.scores(["you are an idiot and a moron idiot", "you are an i d i o t and a m.o.r.o.n idiot"])
    assert plain > 0.7 and spaced > 0.7
    assert toxicity.score_documents(empty, model).count() == 0 and quality.score_quality(empty).count() == 0
