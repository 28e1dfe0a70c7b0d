"""WARC archives that stay readable after damage.

Every record is a gzip member of its own.  The reader checks each record's
length and digest.  Where a check fails it looks for the next member or version
line that starts a valid record, goes on from there, and reports the bytes in
between as quarantined.  Plain records without compression are read as well, and
members that hold several records.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from hashlib import sha256
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.files import read_files, write_files
from meterflow.session import fresh_shared_path, ship_package

VERSION, MEMBER = b"WARC/1.1", b"\x1f\x8b\x08"
START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
PLAIN_START = re.compile(rb"WARC/1\.[01]\r\n")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads below this size are always stored.
LEAST_REVISIT = 100
#: Bytes given to the decompressor at a time.
STEP = 1 << 16
#: Records, and bytes of their payloads, after which a batch of rows is handed over.
BATCH_RECORDS, BATCH_BYTES = 1000, 64_000_000


@dataclass
class Record:
    """One valid record and where it, or the member that holds it, lies in its file."""

    start: int
    end: int
    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


@dataclass
class Gap:
    """Bytes between valid records, or the member that holds them, and the first check that failed there."""

    start: int
    end: int
    reason: str


class Damaged(Exception):
    """A record fails a check."""


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                 date: str) -> bytes:
    """A response record, or a revisit of page ``refers_to``, as one gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Block-Digest: sha256:{sha256(block).hexdigest()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url:
        lines.append("WARC-Target-URI: " + re.sub(r"\s", "%20", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head = VERSION + b"\r\n" + "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def _parse(data: bytes, start: int) -> tuple[int, dict[str, str], dict[str, str], bytes]:
    """End, headers, HTTP headers and payload of the plain record at ``start``."""
    head_end = data.find(b"\r\n\r\n", start)
    if not re.match(rb"WARC/1\.[01]\r\n", data[start:start + 10]) or head_end < 0:
        raise Damaged("no record header")
    headers = _headers(data[start:head_end])
    if not headers.get("content-length", "").isdigit():
        raise Damaged("no content length")
    first = head_end + 4
    end = first + int(headers["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise Damaged("wrong content length")
    block = data[first:end]
    kind, _, digest = headers.get("warc-block-digest", "").partition(":")
    if kind == "sha256" and digest != sha256(block).hexdigest():
        raise Damaged("wrong block digest")
    http, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(b"\r\n\r\n")
        http = _headers(http_head)
    return end + 4, headers, http, payload


def _read_at(data: bytes, start: int, packed: bool) -> tuple[int, Iterable[Record | Gap]]:
    """End and content of the plain record or the member at ``start``."""
    if not packed or data[start:start + 3] != MEMBER:
        end, *parts = _parse(data, start)
        return end, [Record(start, end, *parts)]
    unpacker, at, out = zlib.decompressobj(wbits=31), start, []
    try:
        while not unpacker.eof and at < len(data):
            out.append(unpacker.decompress(data[at:at + STEP]))
            at += STEP
    except zlib.error:
        raise Damaged("broken member") from None
    if not unpacker.eof:
        raise Damaged("member without end")
    end = min(at, len(data)) - len(unpacker.unused_data)
    inside, first = salvage(b"".join(out), packed=False), []
    for item in inside:
        first.append(item)
        if isinstance(item, Record):
            break
    else:
        raise Damaged(first[0].reason if first else "no record header")
    return end, (replace(item, start=start, end=end) for item in chain(first, inside))


def salvage(data: bytes, packed: bool = True) -> Iterator[Record | Gap]:
    """All valid records of an archive in order, with the damaged stretches between them.

    Members are unpacked only if ``packed``.
    """
    at, lost, reason = 0, None, ""
    while at < len(data):
        if lost is None and data[at] == 0:  # padding after a file's last member
            at += 1
            continue
        try:
            end, items = _read_at(data, at, packed)
        except Damaged as damage:
            if lost is None:
                lost, reason = at, str(damage)
            following = (START if packed else PLAIN_START).search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if lost is not None:
            yield Gap(lost, at, reason)
            lost = None
        yield from items
        at = end
    if lost is not None:
        yield Gap(lost, len(data), reason)


def write_archives(pages: DataFrame, path: str, file_bytes: int = 8_000_000, date: str = "1970-01-01T00:00:00Z") -> str:
    """Write a record for every row of ``pages`` (page_id, url, html) into archives under ``path``.

    Of equal payloads of at least 100 bytes the one with the smallest page_id is
    stored and the others revisit it; rows that repeat that page_id are stored
    too.  Null html is an empty payload.  Pages without an id are never referred to.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    firsts = (rows.where(F.length("payload") >= LEAST_REVISIT).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("k")).where("k > 1").drop("k"))
    rows = rows.join(firsts, "digest", "left").withColumn(
        "refers_to", F.expr("CASE WHEN NOT page_id <=> first THEN first END"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, size = [], 0

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], ["file"])

        names = ("page_id", "url", "payload", "digest", "refers_to")
        for batch in batches:
            for values in zip(*(batch.column(c) for c in names)):
                page_id, url, payload, digest, refers_to = (v.as_py() for v in values)
                members.append(record_bytes(page_id, url, payload, digest, refers_to, date))
                size += len(members[-1])
                if size >= file_bytes:
                    yield close()
                    members, size = [], 0
        if members:
            yield close()

    return write_files(rows.mapInArrow(pack, "file binary"), "file", path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and quarantined gaps of all archives under ``path``, one row each.

    A gap has a ``reason`` and no record columns.  ``payload_bytes`` and
    ``payload_digest`` describe the full payload, for a revisit the one that it
    refers to.  Without ``payloads`` the payload column stays null.
    """
    ship_package(spark)
    schema = pa.schema([("path", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("reason", pa.string()),
                        ("record_type", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])

    def page(name: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
        return int(found[1]) if found else None

    def row(name: str, item: Record | Gap) -> tuple:
        if isinstance(item, Gap):
            return (name, item.start, item.end, item.reason, *[None] * 7)
        h, revisit = item.headers, item.headers.get("warc-type") == "revisit"
        size = int(item.http.get("content-length", 0)) if revisit else len(item.payload)
        digest = h.get("warc-payload-digest", "").partition(":")[2] if revisit else sha256(item.payload).hexdigest()
        return (name, item.start, item.end, None, h.get("warc-type"), page(h.get("warc-record-id")),
                h.get("warc-target-uri"), page(h.get("warc-refers-to")), size, digest,
                item.payload if payloads and not revisit else None)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, size = [], 0
                for item in salvage(content.as_buffer().to_pybytes()):
                    rows.append(row(name, item))
                    size += len(rows[-1][-1] or b"")
                    if len(rows) >= BATCH_RECORDS or size >= BATCH_BYTES:
                        yield table(rows)
                        rows, size = [], 0
                if rows:
                    yield table(rows)

    return read_files(spark, path).mapInArrow(
        read, "path string, start long, end long, reason string, record_type string, page_id long, url string, "
              "refers_to long, payload_bytes long, payload_digest string, payload binary")


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages as archives in the shared folder and describe them from what is read back."""
    path = write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), fresh_shared_path(spark, "archives"))
    return read_archives(spark, path, payloads=False).where("reason IS NULL").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
