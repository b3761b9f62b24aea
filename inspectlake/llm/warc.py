"""Web archives (WARC): a writer that stores repeated payloads once, and a Spark data source.

``write_archives`` writes one record per page. Among equal payloads the page
with the least id is a ``response``; the others are ``revisit`` records that
refer to it and hold no payload. Records are gzip members that state their own
compressed length, so a reader steps over those it does not want.

After ``register(spark)``, ``spark.read.format("warc").load(folder)`` reads
archives, plain or compressed, also by other writers. Conditions on
``record_type`` and the other header columns are applied before a payload is
decoded.
Option ``payload``: ``read`` (default), ``skip`` never decodes payloads,
``check`` decodes them only to compare their digests.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    In,
    InputPartition,
    StringStartsWith,
)

from inspectlake.llm.files import locate, open_input
from inspectlake.workspace import stored

SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
PARTITION_BYTES = 64 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record; a revisit (``refers_to`` given) keeps the HTTP headers and drops the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
        f"WARC-Target-URI: {''.join((url or '').split())}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines[7:7] = [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def to_member(record: bytes, level: int = 1) -> bytes:
    """A gzip member whose extra field ``sl`` holds its compressed and plain lengths."""
    packer = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    head = b"\x1f\x8b\x08\x04" + b"\0" * 4 + b"\0\xff"
    size = len(head) + 14 + len(body) + 8
    if size >= 1 << 32:
        raise ValueError("a compressed record must be under 4 GiB")
    extra = struct.pack("<H2sHII", 12, b"sl", 8, size, len(record) & 0xFFFFFFFF)
    return head + extra + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to ``folder``; returns (path, records) per archive.

    Null html counts as empty; payloads under ``min_revisit_bytes`` are always
    responses. Other columns are ignored, and repeated rows give repeated
    records. An archive gets its final name when it is complete.
    """
    system, root = locate(folder)
    system.create_dir(root, recursive=True)
    body = F.coalesce("html", F.lit("")).cast("binary")
    sized = pages.select("page_id", "url", body.alias("payload"), F.sha2(body, 256).alias("same"))
    first = (
        pages.select("page_id", F.sha2(body, 256).alias("same"), F.octet_length(body).alias("n"))
        .where(F.col("n") >= min_revisit_bytes)
        .groupBy("same")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    ready = sized.join(first, "same", "left").select(
        "page_id", "url", "payload", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        system, root = locate(folder)
        out, count, started = None, 0, f"{root}/unfinished/{uuid.uuid4().hex}"
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None:
                    system.create_dir(f"{root}/unfinished", recursive=True)
                    out = system.open_output_stream(started)
                out.write(to_member(format_record(*(c[i].as_py() for c in batch.columns))))
                count += 1
        if out is not None:
            out.close()
            system.move(started, f"{root}/{name}")
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "records": count}])

    return stored(ready.mapInArrow(write, "path string, records long"))


class Record:
    """A record's headers, and its payload on demand."""

    def __init__(self, head: bytes, rest):
        self.rest = rest
        self.headers = parse_headers(head)

    def get(self, column: str) -> str | None:
        value = self.headers.get(HEADERS[column])
        if value is not None and column in ("record_id", "refers_to"):
            value = value.strip("<>")
        return value.removeprefix("sha1:") if value and column == "payload_digest" else value

    def block(self) -> bytes:
        return self.rest(int(self.headers.get("content-length", 0)))

    def payload(self, block: bytes) -> tuple[bytes, int]:
        """(payload, full payload length); the length of what a revisit left out is in its HTTP headers."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return block, len(block)
        head, _, body = block.partition(b"\r\n\r\n")
        if self.headers.get("warc-type") != "revisit":
            return body, len(body)
        return body, int(parse_headers(head).get("content-length", len(body)))


def parse_headers(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def records(source) -> Iterator[Record]:
    """Records of an open archive; a payload is decoded only if asked for before the next record."""
    start = source.read(24)
    source.seek(0)
    if start[:2] == b"\x1f\x8b" and start[3] == 4 and start[12:14] == b"sl":
        while len(start := source.read(24)) == 24:
            size = struct.unpack("<I", start[16:20])[0]
            yield _member(source.read(size - 24))
    else:
        plain = start[:2] != b"\x1f\x8b"
        yield from _stream(io.BufferedReader(source if plain else pa.CompressedInputStream(source, "gzip")))


def _member(packed: bytes) -> Record:
    unpack = zlib.decompressobj(-15)
    seen = b""
    while b"\r\n\r\n" not in seen:
        more = unpack.decompress(unpack.unconsumed_tail if seen else packed, 1024)
        if not more:
            raise ValueError("record without an end of headers")
        seen += more
    head, _, rest = seen.partition(b"\r\n\r\n")
    return Record(head, lambda n: (rest + unpack.decompress(unpack.unconsumed_tail))[:n])


def _stream(source) -> Iterator[Record]:
    while line := source.readline():
        if not line.strip():
            continue
        lines = [line]
        while (line := source.readline()).strip():
            lines.append(line)
        taken = []

        def rest(n: int, taken=taken) -> bytes:
            taken.append(source.read(n))
            return taken[0]

        record = Record(b"".join(lines).rstrip(b"\r\n"), rest)
        yield record
        left = 0 if taken else int(record.headers.get("content-length", 0))
        while left > 0 and (skipped := source.read(min(left, 1 << 20))):
            left -= len(skipped)


class Archives(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: str):
        if payload not in ("read", "skip", "check"):
            raise ValueError("payload must be read, skip or check")
        self.path, self.mode, self.tests = path, payload, []

    def pushFilters(self, filters):
        for item in filters:
            column = item.attribute[0] if len(getattr(item, "attribute", ())) == 1 else None
            if column in HEADERS and isinstance(item, EqualTo | In | StringStartsWith):
                kind = "start" if isinstance(item, StringStartsWith) else "in"
                self.tests.append((column, kind, item.value))
            else:
                yield item

    def wanted(self, record: Record) -> bool:
        for column, kind, value in self.tests:
            found = record.get(column)
            if found is None:
                return False
            if kind == "start":
                if not found.startswith(value):
                    return False
            elif found not in (value if isinstance(value, list | tuple) else (value,)):
                return False
        return True

    def partitions(self):
        """Archives in groups of about ``PARTITION_BYTES``."""
        system, inner = locate(self.path)
        info = system.get_file_info(inner)
        listed = [info] if info.is_file else system.get_file_info(fs.FileSelector(inner))
        prefix = self.path.removesuffix(inner) if self.path.endswith(inner) else "file:"
        groups, held = [[]], 0
        for found in sorted((f for f in listed if f.is_file), key=lambda f: f.path):
            if groups[-1] and held + found.size > PARTITION_BYTES:
                groups.append([])
                held = 0
            groups[-1].append(prefix + found.path)
            held += found.size
        return [Archives(paths) for paths in groups]

    def read(self, partition):
        for path in partition.paths:
            with open_input(path) as source:
                for record in records(source):
                    if self.wanted(record):
                        yield self.row(record)

    def row(self, record: Record) -> tuple:
        headers = [record.get(column) for column in HEADERS]
        if self.mode == "skip":
            return (*headers, None, None)
        payload, size = record.payload(record.block())
        if self.mode == "check":
            if record.get("record_type") == "response" and payload_digest(payload) != record.get("payload_digest"):
                raise ValueError(f"payload of {record.get('record_id')} does not match its digest")
            payload = None
        return (*headers, size, payload)


class WarcSource(DataSource):
    """Registered as ``warc``; see the module's text."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "read"))


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to a session and let Spark hand conditions to Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def _page(column: str) -> Column:
    return F.regexp_extract(column, r"urn:page:(-?\d+)", 1).try_cast("long")


def page_records(archives: DataFrame) -> DataFrame:
    """Page ids instead of record ids, for archives that ``write_archives`` made."""
    return archives.select(
        _page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        _page("refers_to").alias("refers_to"),
    )
