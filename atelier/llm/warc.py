"""Web archives (WARC) whose records can be read one by one.

A gzip file that was compressed as one stream can only be read from its beginning.  The normaliser
inflates such a file once, in order, writes every record again as a gzip member of its own, and keeps
an index of the members' places beside the archive.  Readers then start at any record, so one large
archive is shared out among many tasks.

While it rewrites, it can turn responses whose payload another record has too into *revisits*, which
only name that record.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.llm.shared import keep, located, new_folder

DATE = "2024-01-01T00:00:00Z"
#: Payloads of fewer bytes are always stored.
LEAST_SHARED_BYTES = 1000
#: Compressed bytes that a reading task takes at once, unless a single record is larger.
SPAN_BYTES = 4_000_000
_CHUNK = 1 << 18
_LEVEL = 3
_PAGE = "urn:page:"


def record(kind: str, fields: dict[str, str], block: bytes) -> bytes:
    """One uncompressed record."""
    head = {"WARC-Type": kind, "WARC-Date": DATE, **fields, "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def response(page_id: int, url: str | None, payload: bytes) -> bytes:
    """A page as the server sent it.  Blanks and control characters in the URL are percent-encoded."""
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    fields = {
        "WARC-Record-ID": f"<{_PAGE}{page_id}>",
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": "sha1:" + hashlib.sha1(payload).hexdigest(),
        "Content-Type": "application/http; msgtype=response",
    }
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return record("response", fields, http.encode() + payload)


def revisit(fields: dict[str, str], payload_bytes: int, same_as: int) -> bytes:
    """The record of a page whose payload page `same_as` has too."""
    kept = {n: v for n, v in fields.items() if n in ("WARC-Record-ID", "WARC-Target-URI", "WARC-Payload-Digest")}
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    more = {"WARC-Refers-To": f"<{_PAGE}{same_as}>", "WARC-Profile": profile, "Payload-Length": str(payload_bytes)}
    return record("revisit", kept | more, b"")


def inflated(source: BinaryIO) -> Iterator[bytes]:
    """The content of a gzip file of one or several members, piece by piece."""
    member = zlib.decompressobj(31)
    while chunk := source.read(_CHUNK):
        while chunk:
            yield member.decompress(chunk)
            chunk = member.unused_data
            if member.eof:
                member = zlib.decompressobj(31)


def records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Each record's fields and block; holds one record at a time."""
    held = bytearray()

    def fill(n: int) -> bool:
        while len(held) < n:
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while fill(1):
        searched = 0
        while (end := held.find(b"\r\n\r\n", searched)) < 0:
            searched = max(0, len(held) - 3)
            if not fill(len(held) + 1):
                raise ValueError("the archive ends within a record's fields")
        first, *lines = held[:end].decode().split("\r\n")
        if not first.startswith("WARC/"):
            raise ValueError("not a WARC record")
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        if not fill(end + 8 + size):
            raise ValueError("the archive ends within a record")
        yield fields, bytes(held[end + 4 : end + 4 + size])
        del held[: end + 8 + size]


def payload_of(block: bytes) -> bytes:
    return block[block.index(b"\r\n\r\n") + 4 :]


def normalise(source: BinaryIO, out: BinaryIO, same_as: dict[int, int]) -> list[tuple[int, int]]:
    """Write every record of `source` as its own gzip member; returns the members' places and sizes.

    `same_as` names, by a record's number in the file, the page that has its payload too.
    """
    index, at = [], 0
    for number, (fields, block) in enumerate(records(inflated(source))):
        if number in same_as:
            raw = revisit(fields, len(payload_of(block)), same_as[number])
        else:
            raw = record(fields["WARC-Type"], {n: v for n, v in fields.items() if n not in ("WARC-Type", "WARC-Date", "Content-Length")}, block)
        packer = zlib.compressobj(_LEVEL, zlib.DEFLATED, 31)
        size = out.write(packer.compress(raw) + packer.flush())
        index.append((at, size))
        at += size
    return index


def write_streams(pages: DataFrame, folder: str) -> DataFrame:
    """Write each partition's pages as one gzip stream; returns a row for each record: path, number,
    page_id, digest and size of the payload."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}.warc.gz"
        store, inner = located(path)
        out, number, packer = None, 0, zlib.compressobj(_LEVEL, zlib.DEFLATED, 31)
        for batch in batches:
            rows = []
            for page_id, url, html in zip(batch["page_id"].to_pylist(), batch["url"].to_pylist(), batch["html"], strict=True):
                out = out or store.open_output_stream(inner, compression=None)
                payload = (html.as_py() or "").encode()
                out.write(packer.compress(response(page_id, url, payload)))
                rows.append((path, number, page_id, hashlib.sha1(payload).digest(), len(payload)))
                number += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)
        if out:
            out.write(packer.flush())
            out.close()

    names = ["path", "number", "page_id", "digest", "size"]
    types = [pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
    return pages.mapInArrow(write, "path string, number long, page_id long, digest binary, size long")


def normalise_all(written: DataFrame, folder: str) -> DataFrame:
    """Normalise the streams that `write_streams` described, sharing equal payloads.

    Of equal payloads the record of the largest page_id keeps its own.  Returns a row for each span of
    records to read together: path, start and size.
    """
    large = written.where(F.col("size") >= LEAST_SHARED_BYTES).select("digest", F.struct("page_id", "path", "number").alias("at"))
    last = large.groupBy("digest").agg(F.max("at").alias("last"), F.count("*").alias("n")).where("n > 1")
    shared = large.join(last, "digest").where("at != last").select("at.path", F.struct("at.number", F.col("last.page_id").alias("same_as")).alias("one"))
    paths = keep(written.select("path").distinct(), "streams")
    files = paths.join(shared.groupBy("path").agg(F.collect_list("one").alias("shared")), "path", "left")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, same in zip(batch["path"].to_pylist(), batch["shared"].to_pylist(), strict=True):
                new = f"{folder}/{path.rsplit('/', 1)[1].removesuffix('.warc.gz')}-{uuid.uuid4().hex[:8]}.warc.gz"
                store, inner = located(path)
                target, inner_new = located(new)
                with store.open_input_stream(inner, compression=None) as source, target.open_output_stream(inner_new, compression=None) as out:
                    index = normalise(source, out, {s["number"]: s["same_as"] for s in same or []})
                with target.open_output_stream(inner_new + ".idx") as out:
                    out.write("".join(f"{at} {size}\n" for at, size in index).encode())
                spans = [[new, 0, 0]]
                for _, size in index:
                    if spans[-1][2] and spans[-1][2] + size > SPAN_BYTES:
                        spans.append([new, spans[-1][1] + spans[-1][2], 0])
                    spans[-1][2] += size
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*spans, strict=True)], names=["path", "start", "size"])

    # a task for each file: there are few, so Spark would give them all to one
    return files.repartition(max(1, paths.count())).mapInArrow(rewrite, "path string, start long, size long")


def read_archives(spans: DataFrame) -> DataFrame:
    """Per record: page_id, payload_bytes, payload_digest, record_type and refers_to.

    A response's size and digest are taken from the payload read, a revisit's from its fields.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, size in zip(*(batch[n].to_pylist() for n in ("path", "start", "size")), strict=True):
                store, inner = located(path)
                rows = []
                with store.open_input_file(inner) as source:
                    source.seek(start)
                    raw = pa.BufferReader(source.read(size))
                for fields, block in records(inflated(raw)):
                    page = int(fields["WARC-Record-ID"][1 + len(_PAGE) : -1])
                    if fields["WARC-Type"] == "revisit":
                        same = int(fields["WARC-Refers-To"][1 + len(_PAGE) : -1])
                        rows.append((page, int(fields["Payload-Length"]), fields["WARC-Payload-Digest"][5:], "revisit", same))
                    else:
                        payload = payload_of(block)
                        rows.append((page, len(payload), hashlib.sha1(payload).hexdigest(), fields["WARC-Type"], None))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    return spans.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write all pages to archives in the shared folder, normalise them, and describe them as read back.

    `pages` has page_id, url and html.  A null page is an empty one.  Rows without an id are left out;
    each of several rows with one id has its own record.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").where(F.col("page_id").isNotNull())
    written = keep(write_streams(rows, new_folder(spark, "streams")), "streams-written")
    spans = keep(normalise_all(written, new_folder(spark, "archives")), "archive-spans")
    return read_archives(spans.repartition(max(1, spans.count())))
