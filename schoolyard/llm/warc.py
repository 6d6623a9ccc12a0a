"""WARC archives of web pages: a deterministic sharded writer and a reader.

Records are range-partitioned by id and written in id order. Each record is one
gzip member; a file is closed once it has reached a size, so files roll by compressed
size. Headers, record ids and digests are made anew from the data alone: the same
pages always give the same files, byte for byte, however often a task is retried.

A file is written under a temporary name and then renamed. The manifest, one JSON
row per file, is written last by one Spark job; readers take only the files it
lists, so an interrupted run is never seen.

Of records with equal payloads of at least ``MIN_REVISIT_BYTES`` the one with the
smallest id holds the payload as a ``response``; the others are ``revisit`` records
that refer to it.

Folders may be local to a shared mount or any address that pyarrow's file systems
open. A NULL payload is an empty one, a NULL url leaves out the target header. Ids
are integers; a row with a NULL id cannot be referred to and is left out of the archive.
Rows that repeat an id are all written, in order of url and payload digest; a revisit's own
payload digest tells which of them it repeats.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolyard.llm.scratch import store

FILE_BYTES = 64 << 20
MIN_REVISIT_BYTES = 100
SHARD_BYTES = 256 << 20
# The id range is measured in so many equal cells; a shard is a run of whole cells.
CELLS = 4096
PAGE_URN = "urn:x-page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record, uncompressed."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{PAGE_URN}{page}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}",
            f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{PAGE_URN}{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _RollingFile:
    """Writes one shard's records to numbered files and tells what each file holds."""

    def __init__(self, folder: str, shard: int, limit: int):
        self.files, self.folder = fs.FileSystem.from_uri(folder)
        self.shard, self.limit, self.number, self.stream = shard, limit, 0, None

    def add(self, page: int, member: bytes) -> dict | None:
        if self.stream is None:
            self.name = f"pages-{self.shard:05d}-{self.number:05d}.warc.gz"
            self.temporary = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
            self.stream = self.files.open_output_stream(self.temporary)
            self.size, self.records, self.first, self.digest = 0, 0, page, hashlib.sha256()
        self.stream.write(member)
        self.digest.update(member)
        self.size, self.records, self.last = self.size + len(member), self.records + 1, page
        return self.close() if self.size >= self.limit else None

    def close(self) -> dict | None:
        if self.stream is None:
            return None
        self.stream.close()
        self.files.move(self.temporary, f"{self.folder}/{self.name}")
        self.stream, self.number = None, self.number + 1
        return {"file": self.name, "records": self.records, "bytes": self.size, "sha256": self.digest.hexdigest(),
                "first_page": self.first, "last_page": self.last}


MANIFEST = "file string, records long, bytes long, sha256 string, first_page long, last_page long"


def _writer(folder: str, limit: int, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, done = None, []
        for batch in batches:
            columns = (batch.column(c) for c in ("shard", "page", "url", "payload", "digest", "refers_to"))
            for shard, page, url, payload, digest, refers_to in zip(*columns):
                if out is None or out.shard != shard.as_py():
                    done.append(out and out.close())
                    out = _RollingFile(folder, shard.as_py(), limit)
                text = record(page.as_py(), url.as_py(), payload.as_py(), digest.as_py(), refers_to.as_py(), date)
                done.append(out.add(page.as_py(), gzip.compress(text, 6, mtime=0)))
        done.append(out and out.close())
        rows = [x for x in done if x]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    return write


def _revisits(digests: DataFrame) -> DataFrame:
    """(page, digest, refers_to) of the records whose payload an earlier one holds."""
    long = digests.filter(F.col("size") >= MIN_REVISIT_BYTES)
    first = store(long.groupBy("digest").agg(F.min("page").alias("refers_to"), F.count(F.lit(1)).alias("n"))
                  .filter("n > 1").drop("n"))
    return store(long.join(first, "digest").filter("page > refers_to").select("page", "digest", "refers_to").distinct())


def _shards(digests: DataFrame) -> DataFrame:
    """(cell, shard): runs of neighbouring id cells with about ``SHARD_BYTES`` of payload.

    At most ``CELLS`` rows reach the Spark driver, whatever the number of pages.
    """
    spark = digests.sparkSession
    sizes = digests.groupBy("cell").agg(F.sum("size").alias("size")).orderBy("cell").collect()
    total, rows = 0, []
    for row in sizes:
        rows.append((row["cell"], total // SHARD_BYTES))
        total += row["size"]
    return spark.createDataFrame(rows, "cell long, shard long")


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   date: str = "1970-01-01T00:00:00Z", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages`` to WARC files in ``folder``, a new one; return the manifest.

    ``payload`` is a string or binary column. ``date`` is the capture time of all records.
    """
    body = F.coalesce(F.col(f"`{payload}`").cast("binary"), F.lit(b""))
    rows = pages.select(F.col(f"`{key}`").cast("long").alias("page"), F.col(f"`{url}`").cast("string").alias("url"),
                        body.alias("payload")).filter("page is not null")
    low, high = rows.agg(F.min("page"), F.max("page")).first()
    width = ((high or 0) - (low or 0)) // CELLS + 1
    rows = rows.withColumn("cell", F.floor((F.col("page") - F.lit(low or 0)) / width))
    digests = store(rows.select("page", "cell", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").cast("long").alias("size")))
    shards = _shards(digests)
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path)
    n_shards = shards.agg(F.max("shard")).first()[0] or 0
    ordered = (
        rows.withColumn("digest", F.sha2("payload", 256))
        .join(F.broadcast(shards), "cell").join(_revisits(digests), ["page", "digest"], "left")
        .repartition(n_shards + 1, "shard").sortWithinPartitions("shard", "page", "url", "digest"))
    manifest = ordered.select("shard", "page", "url", "payload", "digest", "refers_to").mapInArrow(
        _writer(folder, file_bytes, date), MANIFEST)
    manifest.write.json(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).json(f"{folder}/manifest")


RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one uncompressed archive."""
    while line := stream.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"not the start of a record: {line[:80]!r}")
        head = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(": ")
            head[name] = value
        block = stream.read(int(head["Content-Length"]))
        stream.read(4)
        if f"sha256:{hashlib.sha256(block).hexdigest()}" != head["WARC-Block-Digest"]:
            raise ValueError(f"damaged record {head['WARC-Record-ID']}")
        http, _, payload = block.partition(b"\r\n\r\n")
        page = lambda name: int(head[name][1 + len(PAGE_URN):-1]) if name in head else None
        yield {"page_id": page("WARC-Record-ID"), "url": head.get("WARC-Target-URI"), "record_type": head["WARC-Type"],
               "refers_to": page("WARC-Refers-To"), "payload_bytes": int(http.rpartition(b": ")[2]),
               "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha256:"),
               "payload": payload if head["WARC-Type"] == "response" else None}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all files in the folder's manifest. ``payload`` is NULL for revisits.

    Block digests are checked; a damaged file fails the read. ``payloads=False`` leaves
    the payload column out after checking it.
    """
    manifest = spark.read.schema(MANIFEST).json(f"{folder}/manifest").select("file")
    schema = RECORD if payloads else RECORD.rpartition(",")[0]
    names = [c.split()[0] for c in schema.split(", ")]
    kinds = pa.schema([(n, pa.binary() if n == "payload" else pa.int64() if n in ("page_id", "refers_to", "payload_bytes") else pa.string())
                       for n in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, size = [], 0
                with files.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    for row in _records(io.BufferedReader(stream, 1 << 20)):
                        rows.append({n: row[n] for n in names})
                        size += 200 + (row["payload_bytes"] if payloads else 0)
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, kinds)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, kinds)

    return manifest.repartition(max(1, manifest.count()), "file").mapInArrow(read, schema)
