"""Web archives: write pages as WARC records and put records back together.

Records longer than a segment are written in parts: the first with the record's
own type, the others as ``continuation`` records that name it as their origin
and carry a segment number; the last tells the total length. Reading groups
parts by origin, orders them by number, checks the total and decodes the
chunked transfer coding of the HTTP message inside.

Pages with equal payloads are stored once. The page with the smallest id is the
``response``; the others are ``revisit`` records that refer to it.

Every record is a gzip member of its own, as other tools expect. Files are
written and read by Spark's own text writer and binary reader, so any store that
Spark reaches will do, and lost tasks leave no partial file behind.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARSED = ("origin string, segment int, total long, page_id long, url string, record_type string, "
          "refers_to long, digest string, block binary")
PAGES = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
         "payload_digest string, payload binary")


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _chunked(payload: bytes, size: int) -> bytes:
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def _unchunked(body: bytes) -> bytes:
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if size == 0:
            return b"".join(out)
        out.append(body[line + 2:line + 2 + size])
        at = line + 2 + size + 2


def _record(headers: list[tuple[str, object]], block: bytes) -> bytes:
    """One record as a gzip member without its last byte, which the text writer adds.

    That byte is the highest of the record's length: zero below 16 MB.
    """
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers if v is not None)
    record = b"WARC/1.1\r\n" + lines.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n"
    return gzip.compress(record, 6, mtime=0)[:-1]


def _page_records(page_id, url, payload: bytes, refers_to, row: str, date: str, segment_bytes: int, chunk_bytes: int):
    revisit = refers_to is not None
    headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block = (headers + b"X-Payload-Length: %d\r\n\r\n" % len(payload) if revisit
             else headers + b"Transfer-Encoding: chunked\r\n\r\n" + _chunked(payload, chunk_bytes))
    origin = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, row)}>"
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    target = None if url is None else url.replace("\r", "%0D").replace("\n", "%0A")
    for n, part in enumerate(parts, 1):
        yield _record([
            ("WARC-Type", ("revisit" if revisit else "response") if n == 1 else "continuation"),
            ("WARC-Record-ID", origin if n == 1 else f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{row}/{n}')}>"),
            ("WARC-Date", date),
            ("WARC-Target-URI", target),
            ("WARC-Payload-Digest", "sha1:" + base32_sha1(payload) if n == 1 else None),
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
             if revisit and n == 1 else None),
            ("X-Page-ID", page_id if n == 1 else None),
            ("X-Refers-To-Page-ID", refers_to if n == 1 else None),
            ("WARC-Segment-Origin-ID", origin if n > 1 else None),
            ("WARC-Segment-Number", n if len(parts) > 1 else None),
            ("WARC-Segment-Total-Length", len(block) if n == len(parts) > 1 else None),
            ("Content-Type", "application/http; msgtype=response")], part)


def write_warc(pages: DataFrame, path: str, min_revisit_bytes: int = 0, segment_bytes: int = 1 << 15,
               chunk_bytes: int = 1 << 12, records_per_file: int = 4096, date: datetime | None = None) -> None:
    """Write one record per row of ``pages`` (``page_id, url, html``) as gzipped WARC files.

    The payload is ``html`` in UTF-8, null as empty. Payloads of at least
    ``min_revisit_bytes`` that occur with several ids are stored once. A null
    url leaves out the target, a null id is never referred to. ``date`` is the
    time of capture in UTC, now by default.
    """
    if segment_bytes > 1 << 23:
        raise ValueError("a segment may have 8 MB at most")
    captured = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("same", F.sha2("payload", 256))
    repeated = (rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("same")
                .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for r in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                records.extend(_page_records(r["page_id"], r["url"], r["payload"], r["refers_to"], r["row"],
                                             captured, segment_bytes, chunk_bytes))
                if len(records) >= 256:
                    yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["value"])
                    records = []
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["value"])

    refers_to = F.when(F.col("page_id") != F.col("first_id"), F.col("first_id"))
    identity = F.concat_ws("/", F.coalesce(F.col("page_id").cast("string"), F.lit("none")),
                           F.monotonically_increasing_id().cast("string"))
    (rows.join(repeated, "same", "left")
     .select("page_id", "url", "payload", refers_to.alias("refers_to"), identity.alias("row"))
     .mapInArrow(run, "value binary").select(F.col("value").cast("string").alias("value"))
     .write.option("lineSep", "\0").option("compression", "none").option("maxRecordsPerFile", records_per_file)
     .text(path))


def _unpacked(data: bytes) -> bytes:
    """All gzip members of a file. It is fed in small steps, since each member hands back what lies behind it."""
    parts, at, view = [], 0, memoryview(data)
    while at < len(data):
        member = zlib.decompressobj(31)
        while not member.eof:
            step = view[at:at + 4096]
            if not step:
                raise ValueError("the archive ends within a record")
            parts.append(member.decompress(step))
            at += len(step) - len(member.unused_data)
    return b"".join(parts)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names lower-cased) and block of each record of an unpacked file."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        size = int(headers["content-length"])
        yield headers, data[end + 4:end + 4 + size]
        at = end + 4 + size + 4


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(),
             pa.binary()]
    names = [field.split()[0] for field in PARSED.split(", ")]

    def made(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    number = lambda h, name: int(h[name]) if name in h else None
    for batch in batches:
        for content in batch.column("content"):
            rows = []
            data = content.as_buffer().to_pybytes()
            for h, block in parse_records(_unpacked(data) if data[:2] == b"\x1f\x8b" else data):
                rows.append((h.get("warc-segment-origin-id", h["warc-record-id"]),
                             number(h, "warc-segment-number") or 1, number(h, "warc-segment-total-length"),
                             number(h, "x-page-id"), h.get("warc-target-uri"), h["warc-type"],
                             number(h, "x-refers-to-page-id"), h.get("warc-payload-digest"), block))
                if len(rows) >= 512:
                    yield made(rows)
                    rows = []
            if rows:
                yield made(rows)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """HTTP messages to payloads, each checked against its record's digest."""
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = [field.split()[0] for field in PAGES.split(", ")]
    for batch in batches:
        rows = []
        for r in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
            message = b"".join(r["blocks"])
            if r["total"] is not None and r["total"] != len(message) or r["segments"] != len(r["blocks"]):
                raise ValueError(f"record {r['origin']}: segments are missing or damaged")
            head, _, body = message.partition(b"\r\n\r\n")
            fields = {k.strip().lower(): v.strip().lower() for k, _, v in (
                line.partition(b":") for line in head.split(b"\r\n")[1:])}
            algorithm, _, digest = (r["digest"] or "").rpartition(":")
            if r["record_type"] == "revisit":
                payload, size = None, int(fields[b"x-payload-length"]) if b"x-payload-length" in fields else None
            else:
                payload = _unchunked(body) if fields.get(b"transfer-encoding") == b"chunked" else body
                size = len(payload)
                found = base32_sha1(payload)
                if algorithm == "sha1" and digest not in (found, base32_sha1(body)):
                    raise ValueError(f"record {r['origin']}: payload does not match its digest")
                digest = found
            rows.append((r["page_id"], r["url"], r["record_type"], r["refers_to"], size, digest, payload))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 7, kinds)], names=names)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per page of the archives below ``path``, payload included.

    Archives may come from anywhere, packed or not: records other than
    responses and revisits are passed over, and pages written elsewhere have no
    ``page_id``. Revisits have no payload of their own; ours carry its length
    and digest and the id of the page that holds it. Missing or damaged segments
    raise an error.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    first = lambda name: F.max(name).alias(name)
    parts = F.sort_array(F.collect_list(F.struct("segment", "block")))
    return (files.mapInArrow(_parse_files, PARSED).groupBy("origin")
            .agg(parts["block"].alias("blocks"), F.max("segment").alias("segments"), first("total"), first("page_id"),
                 first("url"), F.max(F.when(F.col("segment") == 1, F.col("record_type"))).alias("record_type"),
                 first("refers_to"), first("digest"))
            .where("record_type is null or record_type in ('response', 'revisit')")
            .mapInArrow(_decode, PAGES))
