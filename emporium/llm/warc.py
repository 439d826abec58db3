"""WARC archives of crawled pages: a writer that stores copies once, a reader that salvages."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.native import save

MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
END = b"\r\n\r\n"
BATCH_BYTES = 4 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
RECORDS = (
    "path string, start bigint, length bigint, problem string, record_id string, record_type string, "
    "target_uri string, refers_to string, payload_digest string, payload binary"
)


def page_uri(page_id: int | None) -> str:
    return f"urn:x-page:{'' if page_id is None else page_id}"


def _record(page_id: int | None, url: str | None, html: str | None, original: int | None, digest: str, date: str) -> bytes:
    head = [f"WARC-Record-ID: <{page_uri(page_id)}>", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}"]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if original is None:
        payload = (html or "").encode()
        block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + payload
        head = ["WARC-Type: response", *head, "Content-Type: application/http; msgtype=response"]
    else:
        block = b""
        head = ["WARC-Type: revisit", *head, f"WARC-Refers-To: <{page_uri(original)}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join(["WARC/1.0", *head, f"Content-Length: {len(block)}"]).encode() + END + block + END


def write_pages(pages: DataFrame, path: str, date: str, min_bytes: int = 100) -> None:
    """Write one WARC record per page, each a gzip member of its own.

    Of pages with equal html of at least ``min_bytes`` UTF-8 bytes, that with the
    smallest page_id is a response and the others revisit it; NULL html is an
    empty payload.  Pages without a page_id are responses.  ``date`` is the
    capture time, such as 2024-01-31T00:00:00Z.

    Spark's text writer stores the files, so a lost task leaves nothing behind.
    It ends each row with a separator, here a zero byte: the last byte of every
    gzip member whose record is below 16 MiB, so the row leaves that byte out.
    After a larger record the zero is padding, which readers skip.  Repeated rows
    are written each; columns other than page_id, url and html are ignored.
    """
    pages = pages.select("page_id", "url", "html")
    html = F.coalesce("html", F.lit(""))
    digests = pages.where(F.octet_length(html) >= min_bytes).select("page_id", F.sha2(html, 256).alias("digest"))
    originals = digests.groupBy("digest").agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
    revisits = save(
        digests.join(originals.where("n > 1"), "digest").where("page_id <> original")
        .select(F.col("page_id").alias("copy"), "original").distinct(),
        "revisits",
    )

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 100):
                rows = []
                for row in batch.slice(first, 100).to_pylist():
                    member = gzip.compress(
                        _record(row["page_id"], row["url"], row["html"], row["original"], row["digest"], date), 6, mtime=0
                    )
                    rows.append(member[:-1] if member[-1] == 0 else member)
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["value"])

    marked = pages.join(revisits, pages["page_id"] == revisits["copy"], "left").select(
        "page_id", "url", F.when(F.col("original").isNull(), F.col("html")).alias("html"), "original",
        F.sha2(html, 256).alias("digest"),
    )
    marked.mapInArrow(members, "value binary").select(F.col("value").cast("string")).write.option(
        "lineSep", "\0"
    ).option("maxRecordsPerFile", 20_000).text(path)


class Record(NamedTuple):
    size: int
    headers: dict[str, str]
    payload: bytes
    proven: bool  # by its own digest


def _digest_fits(claim: str, payload: bytes) -> bool | None:
    name, _, value = claim.partition(":")
    if name.lower() not in hashlib.algorithms_guaranteed or name.lower().startswith("shake"):
        return None  # an algorithm that can't be checked here
    found = hashlib.new(name.lower(), payload)
    return value.lower() == found.hexdigest() or value.upper() == base64.b32encode(found.digest()).decode()


def parse_record(data: bytes, at: int = 0) -> Record | None:
    """The record at a version line, or None unless its length and digest hold."""
    head_end = data.find(END, at)
    if not data.startswith(VERSION, at) or head_end < 0:
        return None
    lines = data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not headers.get("content-length", "").isdecimal():
        return None
    start = head_end + len(END)
    end = start + int(headers["content-length"])
    if data[end : end + len(END)] != END:
        return None
    payload = data[start:end]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(END)[2]
    claim = headers.get("warc-payload-digest", "")
    fits = _digest_fits(claim, payload) if claim and headers.get("warc-type") != "revisit" else None
    return None if fits is False else Record(end + len(END) - at, headers, payload, bool(fits))


def _unzip(data: bytes, at: int) -> tuple[int, bytes, str | None]:
    """Size, content and damage of the gzip member at a position.

    A member that is "cut" or "broken" gives all that can be unpacked, and the
    size of what was read for it.
    """
    reader, parts, place = zlib.decompressobj(31), [], at
    view = memoryview(data)
    try:
        while not reader.eof and place < len(data):
            parts.append(reader.decompress(view[place : place + 65536]))
            place += 65536
    except zlib.error:
        # The failed call returned nothing: read its bytes again one by one.
        reader = zlib.decompressobj(31)
        for first in range(at, place, 65536):
            reader.decompress(view[first : first + 65536])
        try:
            while place < len(data):
                parts.append(reader.decompress(view[place : place + 1]))
                place += 1
        except zlib.error:
            pass
        return place - at, b"".join(parts), "broken"
    size = min(place, len(data)) - len(reader.unused_data) - at
    return size, b"".join(parts), None if reader.eof else "cut"


def _unpacked_records(content: bytes) -> Iterator[tuple[int, Record | None]]:
    """(length, record) for a member's content; record is None for bytes that hold none."""
    at, bad = 0, None
    while at < len(content):
        if record := parse_record(content, at):
            if bad is not None:
                yield at - bad, None
                bad = None
            yield record.size, record
            at += record.size
        elif bad is None and content[at] in b"\r\n\0":
            at += 1
        else:
            bad = at if bad is None else bad
            following = content.find(VERSION, at + 1)
            at = following if following >= 0 else len(content)
    if bad is not None:
        yield len(content) - bad, None


def _member_records(data: bytes, at: int) -> tuple[int, list[tuple[int, Record | None]]]:
    """Size of the gzip member at a position and what it holds; nothing if no record is left.

    Where a checksum fails but no bad bytes are found, the damage is in a record
    without a digest of its own, so such records count as bad.
    """
    size, content, damage = _unzip(data, at)
    found = list(_unpacked_records(content))
    if damage == "broken" and all(record for _, record in found):
        found = [(length, record if record.proven else None) for length, record in found]
    if damage:  # what was read may reach into the next member
        following = data.find(MEMBER, at + 1, at + size)
        size = following - at if following >= 0 else size
    return size, found if any(record for _, record in found) else []


def salvage(data: bytes) -> Iterator[tuple[int, int, Record | None]]:
    """(start, length, record) for all that can be read; record is None for a gap.

    Where a check fails, the search goes on at the next gzip member or version
    line that holds a valid record; all bytes in between are one gap.  The same
    search runs inside a gzip member, also in what is left of a damaged one.  Its
    records have the member's start and length, and a gap between them has the
    member's start and the number of bad bytes, unpacked.
    """
    at, bad = 0, None
    while at < len(data):
        found: list[tuple[int, Record | None]] = []
        size = 0
        if data.startswith(MEMBER, at):
            size, found = _member_records(data, at)
        elif record := parse_record(data, at):
            found, size = [(record.size, record)], record.size
        elif bad is None and data[at] in b"\r\n\0":
            at += 1
            continue
        if found:
            if bad is not None:
                yield bad, at - bad, None
                bad = None
            for length, record in found:
                yield at, size if record else length, record
            at += size
        else:
            bad = at if bad is None else bad
            following = [p for p in (data.find(MEMBER, at + 1), data.find(VERSION, at + 1)) if p >= 0]
            at = min(following, default=len(data))
    if bad is not None:
        yield bad, len(data) - bad, None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of WARC files, plain or gzipped, and the byte gaps that hold none.

    One row per record, ``problem`` NULL; one per gap with only path, start,
    length and ``problem``.  Files are read whole, one per row, so they should be
    of some tens or hundreds of megabytes; an empty file gives no rows.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("path", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("problem", pa.string()),
            ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
            ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload", pa.binary()),
        ])
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows, size = [], 0
                for start, length, record in salvage(content.as_py()):
                    row = {"path": name, "start": start, "length": length}
                    if record is None:
                        row["problem"] = "no valid record"
                    else:
                        head = record.headers
                        row |= {
                            "record_id": head.get("warc-record-id", "").strip("<>"), "record_type": head.get("warc-type"),
                            "target_uri": head.get("warc-target-uri"), "payload_digest": head.get("warc-payload-digest"),
                            "refers_to": head.get("warc-refers-to", "").strip("<>") or None, "payload": record.payload,
                        }
                        size += len(record.payload)
                    rows.append(row)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, RECORDS)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Sizes and digests per record, those of a revisit taken from what it refers to.

    Returns (record_id, record_type, refers_to, payload_bytes, payload_digest);
    a revisit whose original is lost has NULL payload_bytes and payload_digest.
    """
    measured = save(
        records.where("problem IS NULL").select(
            "record_id", "record_type", "refers_to",
            F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"),
        ),
        "warc-records",
    )
    revisits = measured.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest")
    originals = measured.join(revisits.select(F.col("refers_to").alias("record_id")).distinct(), "record_id", "left_semi")
    originals = originals.select(F.col("record_id").alias("refers_to"), "payload_bytes", "payload_digest").dropDuplicates(["refers_to"])
    return measured.where("record_type <> 'revisit'").unionByName(revisits.join(originals, "refers_to", "left"))
