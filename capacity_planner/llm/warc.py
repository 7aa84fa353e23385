"""Web pages in WARC archives, written and read as streams of chunks.

Payloads travel as a table of chunks: rows of a record number, a chunk number and a bounded
part of the payload.  The SHA-1 digest of a payload grows from chunk to chunk, and its last
row carries the result, so no step ever holds a whole payload of its own.  Pages whose
payloads are equal share one response record; the others are revisit records that refer to
it.  Archives have a gzip member for each record, as usual for `.warc.gz` files.

Tasks write archives under names of their own and hand on those names only once complete;
archives that a lost or repeated task left behind are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capacity_planner.sources.tables import materialize, scratch_path

#: Bytes of a payload in one row, of a batch of rows, and of an archive before the next begins.
CHUNK_BYTES = 1 << 20
BATCH_BYTES = 16 << 20
ARCHIVE_BYTES = 1 << 30
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNKS = "record long, key long, url string, chunk long, data binary, payload_bytes long, payload_digest string"
RECORDS = (
    "record_id string, key long, record_type string, refers_to long, chunk long, payload_bytes long, payload_digest string"
)


def _digest(running: hashlib._Hash) -> str:
    return base64.b32encode(running.digest()).decode()


class _Rows:
    """Rows gathered into batches of bounded size."""

    def __init__(self, names: list[str]):
        self.names, self.rows, self.size = names, [], 0

    def add(self, row: tuple, size: int) -> Iterator[dict[str, list]]:
        self.rows.append(row)
        self.size += size + 100
        if self.size > BATCH_BYTES:
            yield from self.rest()

    def rest(self) -> Iterator[dict[str, list]]:
        if self.rows:
            yield dict(zip(self.names, map(list, zip(*self.rows)), strict=True))
            self.rows, self.size = [], 0


def payload_chunks(pages: DataFrame, key: str, url: str, payload: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of a column of texts (UTF-8) or bytes; null counts as empty, and an empty payload has one chunk.

    The last chunk of a payload has its full length and digest, the others have null there.
    """
    schema = pa.schema([
        ("record", pa.int64()), ("key", pa.int64()), ("url", pa.string()), ("chunk", pa.int64()),
        ("data", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _Rows(schema.names)
        for rows in batches:
            names = [rows.column(c).to_pylist() for c in ("record", "key", "url")]
            for *own, text in zip(*names, rows.column("payload"), strict=True):
                body = memoryview(text.as_buffer() or b"")
                running, last = hashlib.sha1(), max(0, (len(body) - 1) // chunk_bytes)
                for chunk in range(last + 1):
                    data = body[chunk * chunk_bytes : (chunk + 1) * chunk_bytes]
                    running.update(data)
                    end = (len(body), _digest(running)) if chunk == last else (None, None)
                    for batch in found.add((*own, chunk, bytes(data), *end), len(data)):
                        yield pa.RecordBatch.from_pydict(batch, schema)
        for batch in found.rest():
            yield pa.RecordBatch.from_pydict(batch, schema)

    columns = [F.monotonically_increasing_id().alias("record"), F.col(key).cast("long").alias("key")]
    rows = pages.select(*columns, F.col(url).alias("url"), F.col(payload).alias("payload"))
    return rows.mapInArrow(run, CHUNKS)


def record_kinds(chunks: DataFrame, least_bytes: int) -> DataFrame:
    """`record`, `size`, `digest`, and for revisits the response's `first_record` and `first_key`.

    Of records with equal payloads of `least_bytes` or more, the one with the largest key is
    the response (null keys come last; ties: the one stored last).
    """
    ends = chunks.where("payload_digest is not null").select(
        "record", "key", F.col("payload_bytes").alias("size"), F.col("payload_digest").alias("digest")
    )
    first = F.max(F.struct(F.col("key").isNotNull().alias("named"), "key", "record")).alias("first")
    shared = ends.where(F.col("size") >= least_bytes).groupBy("digest", "size").agg(first, F.count(F.lit(1)).alias("copies"))
    joined = ends.join(shared.where("copies > 1"), ["digest", "size"], "left")
    other = F.col("first.record") != F.col("record")
    return joined.select(
        "record", "size", "digest", F.when(other, F.col("first.record")).alias("first_record"),
        F.when(other, F.col("first.key")).alias("first_key"),
    )


def _opened(path: str, write: bool) -> BinaryIO:
    system, inner = fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    if not write:
        return system.open_input_stream(inner, compression=None)
    system.create_dir(os.path.dirname(inner), recursive=True)
    return system.open_output_stream(inner, compression=None)


def _record_id(run: str, record: int) -> str:
    return f"<{uuid.uuid5(uuid.UUID(run), str(record)).urn}>"


def _head(run: str, date: str, row: dict) -> bytes:
    """A record's WARC and HTTP headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {row['size']}\r\n\r\n".encode()
    revisit = row["first_record"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(run, row["record"]),
        "WARC-Date": date,
        "WARC-Target-URI": urllib.parse.quote(row["url"] or "about:blank", safe=";/?:@&=+$,#%!*'()[]~"),
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if revisit else row["size"]),
        "X-Page-Key": row["key"],
    }
    if revisit:
        fields |= {
            "WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": _record_id(run, row["first_record"]),
            "X-Refers-To-Key": row["first_key"],
        }
    lines = [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    return b"WARC/1.1\r\n" + "".join(lines).encode() + b"\r\n" + http


class _Archives:
    """Writes records one after another into archives of bounded size."""

    def __init__(self, folder: str, most_bytes: int):
        self.folder, self.most_bytes = folder, most_bytes
        self.stream, self.path, self.written, self.done = None, "", 0, []

    def begin(self, head: bytes) -> None:
        if self.stream is None:
            self.path = os.path.join(self.folder, f"{uuid.uuid4().hex}.warc.gz")
            self.stream, self.written = _opened(self.path, write=True), 0
        self.member = zlib.compressobj(wbits=31)
        self.add(head)

    def add(self, data: bytes) -> None:
        self._put(self.member.compress(data))

    def end(self) -> None:
        self._put(self.member.compress(b"\r\n\r\n") + self.member.flush())
        if self.written >= self.most_bytes:
            self.close()

    def _put(self, data: bytes) -> None:
        self.stream.write(data)
        self.written += len(data)

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()
            self.done.append(self.path)
            self.stream = None


def write_archives(chunks: DataFrame, folder: str, least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a stored chunk table as WARC archives under `folder`; returns the stored list of complete archives, `path`."""
    run_id, date = str(uuid.uuid4()), datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives, begun = _Archives(folder, archive_bytes), False
        for rows in batches:
            for row in rows.to_pylist():
                if row["chunk"] == 0:
                    if begun:
                        archives.end()
                    archives.begin(_head(run_id, date, row))
                    begun = True
                if row["data"]:
                    archives.add(row["data"])
        if begun:
            archives.end()
        archives.close()
        yield pa.RecordBatch.from_pydict({"path": pa.array(archives.done, pa.string())})

    joined = chunks.drop("payload_bytes", "payload_digest").join(record_kinds(chunks, least_bytes), "record")
    needed = joined.where("first_record is null or chunk = 0")
    data = F.when(F.col("first_record").isNull(), F.col("data")).alias("data")
    streams = needed.select("record", "chunk", "key", "url", data, "size", "digest", "first_record", "first_key")
    return materialize(streams.repartition("record").sortWithinPartitions("record", "chunk").mapInArrow(run, "path string"), "archives")


class _Header(NamedTuple):
    fields: dict[str, str]
    http: dict[str, str]
    left: int  # bytes of the payload that follow


def _fields(stream: BinaryIO) -> tuple[dict[str, str], int]:
    """Header fields up to the empty line, by lower-case name, and the bytes read."""
    found, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found, size


def _next_header(stream: BinaryIO) -> _Header | None:
    while (line := stream.readline()) and not line.strip():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    fields, _ = _fields(stream)
    left, http = int(fields["content-length"]), {}
    if fields.get("content-type", "").startswith("application/http") and left:
        left -= len(stream.readline())
        http, size = _fields(stream)
        left -= size
    return _Header(fields, http, left)


def _whole(value: str | None) -> int | None:
    return None if value is None else int(value)


def read_archives(archives: DataFrame, data: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Records of WARC archives (`.warc.gz`), streamed as chunks; archives: a column `path`, one task for each.

    Columns: `record_id`, `key`, `record_type`, `refers_to` (a revisit's response, by key),
    `chunk`, `payload_bytes`, `payload_digest` and `data`.  The last chunk of each record has the
    full payload's length and digest, taken from the bytes read, or for a revisit from its
    headers; the others have null there.  Without `data`, only last chunks are returned.
    A payload that doesn't match its record's digest is an error.
    """
    names = ["record_id", "key", "record_type", "refers_to", "chunk", "payload_bytes", "payload_digest", *["data"] * data]
    kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), *[pa.binary()] * data]
    schema = pa.schema(list(zip(names, kinds, strict=True)))

    def records(stream: BinaryIO) -> Iterator[tuple[tuple, int]]:
        while header := _next_header(stream):
            fields, http, left = header
            kind, stated = fields["warc-type"], fields.get("warc-payload-digest", "").removeprefix("sha1:")
            own = (fields["warc-record-id"], _whole(fields.get("x-page-key")), kind, _whole(fields.get("x-refers-to-key")))
            running, size, chunk = hashlib.sha1(), 0, 0
            while True:
                part = stream.read(min(left, chunk_bytes))
                if left and not part:
                    raise EOFError(f"record {own[0]} ends early")
                running.update(part)
                size, left = size + len(part), left - len(part)
                end = (None, None)
                if not left:
                    end = (size, _digest(running))
                    if kind == "revisit":
                        end = (_whole(http.get("content-length")), stated or None)
                    elif stated and stated != end[1]:
                        raise ValueError(f"payload of record {own[0]} doesn't match its digest")
                if data or not left:
                    yield (*own, chunk, *end, *[part] * data), len(part) * data
                if not left:
                    break
                chunk += 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _Rows(names)
        for rows in batches:
            for path in rows.column("path").to_pylist():
                with _opened(path, write=False) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row, size in records(stream):
                        for batch in found.add(row, size):
                            yield pa.RecordBatch.from_pydict(batch, schema)
        for batch in found.rest():
            yield pa.RecordBatch.from_pydict(batch, schema)

    spread = archives.select("path").repartition(max(1, archives.count()))
    return spread.mapInArrow(run, RECORDS + ", data binary" * data)


def archive_pages(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 0
) -> DataFrame:
    """Write pages as WARC archives under `folder`, read them back and describe each record.

    One row per page: key, `payload_bytes` and `payload_digest` (base32 SHA-1) of its full
    payload, `record_type` (`response` or `revisit`) and `refers_to` (a revisit's response).
    Repeated rows and keys are records of their own.  No pages give no archives and no rows.
    """
    chunks = scratch_path(pages.sparkSession, "payload-chunks")
    payload_chunks(pages, key, url, payload).write.option("compression", "zstd").parquet(chunks)
    archives = write_archives(pages.sparkSession.read.parquet(chunks), folder, least_bytes)
    records = read_archives(archives, data=False)
    return records.select(F.col("key").alias(key), "payload_bytes", "payload_digest", "record_type", "refers_to")
