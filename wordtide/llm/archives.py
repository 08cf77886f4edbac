"""Web archives as seekable Zstandard bundles of WARC records.

A bundle is a row of independent Zstandard frames, each holding whole records,
then a skippable frame with the table of frame sizes.  An index maps each record
to its frame and its place there, so one record is read without the others.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.tables import read_table, saved, text_or_empty
from wordtide.session import new_folder

FRAME_BYTES = 1 << 20        # a frame closes once its records reach this size
BUNDLE_BYTES = 1 << 28       # a bundle closes once its frames reach this size
# Seekable format: a skippable frame of 8-byte entries ending in count, flags and magic number.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
FOOTER_BYTES = 9
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD_DATE = b"1970-01-01T00:00:00Z"   # pages carry no fetch time

INDEX_SCHEMA = "page_id long, bundle string, frame int, place long, length long"
PAGE_SCHEMA = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
               "refers_to long, payload binary")


def record_id(page_id: int | None) -> bytes:
    return b"<urn:uuid:%s>" % str(uuid.uuid5(uuid.NAMESPACE_URL, f"page:{page_id}")).encode()


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC/1.1 record; a revisit keeps the headers and leaves the payload out."""
    revisit = refers_to is not None
    block = HTTP_HEAD if revisit else HTTP_HEAD + payload
    head = [b"WARC/1.1", b"WARC-Type: " + (b"revisit" if revisit else b"response"),
            b"WARC-Record-ID: " + record_id(page_id), b"WARC-Date: " + RECORD_DATE,
            b"WARC-Target-URI: " + "".join((url or "").split()).encode(),
            b"WARC-Payload-Digest: sha1:" + payload_digest(payload).encode(),
            b"X-Payload-Length: %d" % len(payload)]
    if page_id is not None:
        head.append(b"X-Page-ID: %d" % page_id)
    if revisit:
        head += [b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 b"WARC-Refers-To: " + record_id(refers_to), b"X-Refers-To-Page: %d" % refers_to]
    head += [b"Content-Type: application/http; msgtype=response", b"Content-Length: %d" % len(block)]
    return b"\r\n".join(head) + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The page that a record keeps; a revisit's payload is null."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:] if b": " in line)
    payload = block[:int(fields[b"Content-Length"])][len(HTTP_HEAD):]
    revisit = fields[b"WARC-Type"] == b"revisit"
    number = lambda name: int(fields[name]) if name in fields else None
    digest = fields[b"WARC-Payload-Digest"].removeprefix(b"sha1:").decode()
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"payload of record {fields[b'WARC-Record-ID'].decode()} is damaged")
    return {"page_id": number(b"X-Page-ID"), "payload_bytes": number(b"X-Payload-Length"),
            "payload_digest": digest, "record_type": fields[b"WARC-Type"].decode(),
            "refers_to": number(b"X-Refers-To-Page"), "payload": None if revisit else payload}


class BundleWriter:
    """Writes records to numbered bundles below a folder that all executors share."""

    def __init__(self, folder: str):
        self.files, self.root = fs.FileSystem.from_uri(folder)
        self.files.create_dir(self.root, recursive=True)
        self.folder = folder
        self.stem = uuid.uuid4().hex   # a repeated task writes bundles of its own
        self.bundles = 0
        self.out = None
        self.records: list[tuple[int | None, bytes]] = []
        self.size = 0

    def add(self, page_id: int | None, record: bytes) -> list[dict]:
        """Queue a record; returns the index rows of a frame that this closes."""
        self.records.append((page_id, record))
        self.size += len(record)
        return self._close_frame() if self.size >= FRAME_BYTES else []

    def _close_frame(self) -> list[dict]:
        if self.out is None:
            name = f"{self.stem}-{self.bundles}.warc.zst"
            self.bundle = f"{self.folder}/{name}"
            self.out, self.table, self.written = self.files.open_output_stream(
                f"{self.root}/{name}", compression=None), [], 0
        frame = zstandard.ZstdCompressor(level=3).compress(b"".join(r for _, r in self.records))
        rows, place = [], 0
        for page_id, record in self.records:
            rows.append({"page_id": page_id, "bundle": self.bundle, "frame": len(self.table),
                         "place": place, "length": len(record)})
            place += len(record)
        self.out.write(frame)
        self.table.append((len(frame), place))
        self.written += len(frame)
        self.records, self.size = [], 0
        if self.written >= BUNDLE_BYTES:
            self._close_bundle()
        return rows

    def _close_bundle(self) -> None:
        body = b"".join(struct.pack("<II", *sizes) for sizes in self.table)
        body += struct.pack("<IBI", len(self.table), 0, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(body)) + body)
        self.out.close()
        self.out, self.bundles = None, self.bundles + 1

    def finish(self) -> list[dict]:
        rows = self._close_frame() if self.records else []
        if self.out is not None:
            self._close_bundle()
        return rows


def seek_table(file) -> list[tuple[int, int]]:
    """Offset and compressed size of every frame of an open bundle, from its footer."""
    file.seek(file.size() - FOOTER_BYTES)
    frames, _, magic = struct.unpack("<IBI", file.read(FOOTER_BYTES))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("not a seekable bundle")
    file.seek(file.size() - FOOTER_BYTES - 8 * frames)
    table, offset = [], 0
    for compressed, _ in struct.iter_unpack("<II", file.read(8 * frames)):
        table.append((offset, compressed))
        offset += compressed
    return table


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page as a WARC record below ``folder`` and return the record index.

    Of pages with equal payloads the one with the largest id is a response; the
    others revisit it.  Payloads meet by size and digest, so only narrow keys
    are grouped and a payload shared by very many pages costs no more.  A null
    payload is empty; rows that repeat the largest id are all responses, and so
    are pages whose whole group has no id.  The index is saved, so no later
    failure writes an archive again.
    """
    payload = text_or_empty("html").cast("binary")
    keyed = pages.select("page_id", "url", payload.alias("payload"),
                         F.octet_length(payload).alias("size"), F.sha1(payload).alias("digest"))
    latest = keyed.groupBy("size", "digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("n")) \
        .where("n > 1")
    revisits = (keyed.select("page_id", "size", "digest").join(latest, ["size", "digest"])
                .where("NOT page_id <=> latest")
                .select(F.col("page_id").alias("repeat_id"), F.col("digest").alias("of_digest"), "latest")
                .distinct())
    decided = keyed.join(revisits, F.col("page_id").eqNullSafe(F.col("repeat_id"))
                         & (F.col("digest") == F.col("of_digest")), "left") \
        .select("page_id", "url", "payload", "latest")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = BundleWriter(folder)
        for batch in batches:
            rows = []
            for page_id, url, body, refers_to in zip(*[c.to_pylist() for c in batch.columns]):
                rows += writer.add(page_id, warc_record(page_id, url, body, refers_to))
            yield pa.RecordBatch.from_pylist(rows, schema=_INDEX)
        yield pa.RecordBatch.from_pylist(writer.finish(), schema=_INDEX)

    return saved(decided.mapInArrow(write, INDEX_SCHEMA), "archive-index")


def read_archives(index: DataFrame) -> DataFrame:
    """Read the indexed records back, each frame once for the records wanted of it.

    Any rows of the index do: a single record, a sample or the whole archive.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = frame = None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if opened != row["bundle"]:
                    files, path = fs.FileSystem.from_uri(row["bundle"])
                    file = files.open_input_file(path)
                    opened, table, frame = row["bundle"], seek_table(file), None
                if frame != row["frame"]:
                    frame = row["frame"]
                    file.seek(table[frame][0])
                    data = zstandard.ZstdDecompressor().decompress(file.read(table[frame][1]))
                rows.append(parse_record(data[row["place"]:row["place"] + row["length"]]))
            yield pa.RecordBatch.from_pylist(rows, schema=_PAGE)

    return (index.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "place")
            .mapInArrow(read, PAGE_SCHEMA))


_INDEX = pa.schema([("page_id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int32()),
                    ("place", pa.int64()), ("length", pa.int64())])
_PAGE = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                   ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every web page of the corpus and list what the archives hold."""
    index = write_archives(read_table(spark, root, "pages"), new_folder(spark, "archives"))
    return read_archives(index).drop("payload")
