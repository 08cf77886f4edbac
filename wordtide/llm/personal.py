"""Personal data in documents, and the words beside it that would give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  A word
can reveal such an entity even where the entity itself is removed: how much so
is estimated from how many texts of the corpus hold both.  Words that disclose
too much are marked as well, wherever they stand in a text with the entity.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.tables import WORD_PATTERN, read_table, saved, text_or_empty

KINDS = ("email", "ip", "card", "phone", "term")
# What each kind looks like.  A look-behind only skips starts that cannot match anew.
EMAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]+\Z")
EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARKS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "term": "[REMOVED]"}

TRIMMED = ".,;:!?()[]\"'"
LEAST_TOGETHER = 2       # texts in which a word and an entity must meet
DISCLOSURE = 0.5         # share of an entity's information that a word may carry
TERMS_COUNTED = 1 << 18  # different words that a task counts before it hands them on
_WORD = re.compile(WORD_PATTERN)

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end = at = 0
    while (at := text.find("@", at)) >= 0:
        name_end, start = at, at
        while start > end and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        host = EMAIL_HOST.match(text, at) if start < name_end else None
        if host:
            yield start, host.end(), "email"
            end = host.end()
        at = end if host else at + 1


def find_entities(text: str) -> list[Span]:
    """Spans of personal data: start, end (exclusive) and kind, by start, then kind."""
    found = list(_emails(text)) if "@" in text else []
    for m in IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) < 4 and int(part) <= 255 for part in parts):
            found.append((m.start(), m.end(), "ip"))
    for m in CARD.finditer(text):
        digits = re.sub(r"[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), m.end(), "card"))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(re.sub(r"[^0-9]", "", m[0])) <= 15:
                found.append((m.start(), m.end(), "phone"))
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def without_entities(text: str, spans: list[Span]) -> str:
    """The text with spaces in place of the entities, so that all else keeps its place."""
    out, done = [], 0
    for start, end, _ in spans:
        if end > done:
            start = max(start, done)
            out += [text[done:start], " " * (end - start)]
            done = end
    return "".join(out) + text[done:]


def terms_of(text: str) -> set[str]:
    """The different words outside the entities, in lower case and without punctuation around them."""
    words = set(_WORD.findall(without_entities(text, find_entities(text))))
    return {word.strip(TRIMMED).lower() for word in words} - {""}


def places_of(terms: set[str], text: str) -> list[Span]:
    """Every place outside the entities where one of the terms stands."""
    found = []
    for m in _WORD.finditer(without_entities(text, find_entities(text))):
        word = m[0].strip(TRIMMED)
        if word.lower() in terms:
            at = m.start() + m[0].find(word)
            found.append((at, at + len(word), "term"))
    return found


def replace_spans(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind's mark; overlapping spans share the first mark."""
    out, end = [], 0
    for start, stop, kind in spans:
        if start >= end:
            out += [text[end:start], MARKS[kind]]
        end = max(end, stop)
    return "".join(out) + text[end:]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(uses), pa.string()), pa.array(list(uses.values()), pa.int64())], ["term", "uses"])

    uses = Counter()
    for batch in batches:
        for text in batch.column(0).to_pylist():
            uses.update(terms_of(text))
            if len(uses) >= TERMS_COUNTED:
                yield counted()
                uses.clear()
    yield counted()


def _list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [list(terms_of(text)) for text in batch.column(3).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(terms, pa.list_(pa.string()))], ["copy_of", "copies", "entities", "terms"])


def _mark_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = [written(places_of(set(terms), text)).split(",")
                  for terms, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(places, pa.list_(pa.string()))], ["copy_of", "terms"])


def revealing_terms(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """The terms (``copy_of``, ``term``) of each text that disclose too much of an entity in it.

    ``texts`` has each different text with entities once: ``copy_of`` (its hash),
    ``text``, ``entities`` and ``copies``, the documents that have it.  An entity's
    information is -log2 of its share of the documents; what a term discloses is
    their pointwise mutual information.  Copies of one text show no link between
    a term and an entity, so entities of a single text need no terms.
    """
    held = texts.select("copy_of", "copies", F.explode("entities").alias("entity"))
    entities = saved(held.groupBy("entity").agg(F.sum("copies").alias("with_entity"), F.count("*").alias("texts"))
                     .where(F.col("texts") >= LEAST_TOGETHER).drop("texts"), "shared-entities")
    shared = held.join(entities, "entity").groupBy("copy_of").agg(F.collect_list("entity").alias("shared"))
    listed = saved(texts.join(shared, "copy_of").select("copy_of", "copies", "shared", "text").mapInArrow(
        _list_terms, "copy_of long, copies long, entities array<string>, terms array<string>"), "terms-beside")
    beside = (listed.select("copy_of", "copies", "terms", F.explode("entities").alias("entity"))
              .select("copy_of", "copies", "entity", F.explode("terms").alias("term")))
    together = (beside.groupBy("entity", "term").agg(F.sum("copies").alias("together"), F.count("*").alias("texts"))
                .where(F.col("texts") >= LEAST_TOGETHER))
    uses = (docs.select(text_or_empty()).mapInArrow(_count_terms, "term string, uses long")
            .groupBy("term").agg(F.sum("uses").alias("uses")))
    everything = F.lit(docs.count())
    information = F.log2(everything / F.col("with_entity"))
    disclosed = F.log2(F.col("together") * everything / (F.col("uses") * F.col("with_entity")))
    revealing = saved(together.join(uses, "term").join(entities, "entity")
                      .where(disclosed > DISCLOSURE * information).select("entity", "term"), "revealing-terms")
    return beside.join(revealing, ["entity", "term"]).select("copy_of", "term")


_FOUND = "doc_id long, copy_of long, {}, base string, entities array<string>, text string" \
    .format(", ".join(f"n_{kind} long" for kind in KINDS[:-1]))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(2).to_pylist()
        spans = [find_entities(text) for text in texts]
        counts = {f"n_{kind}": pa.array([sum(s[2] == kind for s in each) for each in spans], pa.int64())
                  for kind in KINDS[:-1]}
        entities = [sorted({text[start:end].lower() for start, end, _ in each}) for text, each in zip(texts, spans)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), *counts.values(), pa.array(map(written, spans), pa.string()),
             pa.array(entities, pa.list_(pa.string())),
             pa.array([text if each else None for text, each in zip(texts, spans)], pa.string())],
            ["doc_id", "copy_of", *counts, "base", "entities", "text"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data and revealing words of every text.

    Returns ``doc_id``, the number of entities of each kind (``n_email``, ``n_ip``,
    ``n_card``, ``n_phone``), ``base_sha256`` (digest of the entities' spans) and
    ``spans``: kind, start and end of entities and revealing words, in order.  A
    null text is empty and has none; repeated rows get equal results.
    """
    text = text_or_empty()
    found = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text), text)
                  .mapInArrow(_find, _FOUND), "personal-data")
    texts = saved(found.where(F.size("entities") > 0).groupBy("copy_of").agg(
        F.first("text").alias("text"), F.first("entities").alias("entities"), F.count("*").alias("copies")),
        "texts-with-entities")
    terms = (revealing_terms(texts, docs).groupBy("copy_of").agg(F.collect_set("term").alias("terms"))
             .join(texts.select("copy_of", "text"), "copy_of")
             .mapInArrow(_mark_terms, "copy_of long, terms array<string>"))
    spans = F.filter(F.concat(F.split("base", ","), F.coalesce("terms", F.array().cast("array<string>"))),
                     lambda span: span != "")
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    ordered = F.array_sort(F.transform(spans, lambda span: F.struct(
        F.split_part(span, F.lit(":"), F.lit(2)).cast("int").alias("start"),
        F.array_position(kinds, F.split_part(span, F.lit(":"), F.lit(1))).alias("kind"), span.alias("span"))))
    return found.join(terms, "copy_of", "left").select(
        "doc_id", *[f"n_{kind}" for kind in KINDS[:-1]], F.sha2("base", 256).alias("base_sha256"),
        F.array_join(F.transform(ordered, lambda s: s["span"]), ",").alias("spans"))


def sanitised_text(text: str, spans: str) -> str:
    """The text with everything that ``spans`` lists removed or generalised to its kind."""
    listed = [span.split(":") for span in spans.split(",") if span]
    return replace_spans(text, [(int(start), int(end), kind) for kind, start, end in listed])


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document of the corpus."""
    return find_personal_data(read_table(spark, root, "documents"))
