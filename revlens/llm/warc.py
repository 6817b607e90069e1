"""Web archives (WARC): writing pages, and reading payloads in bounded chunks.

The reader never holds a whole record. A payload becomes rows of record id,
chunk number and bytes, and each row carries the digest of the payload so far,
so the last row has that of the whole.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK = 2**20
LINE = "\r\n"
CHUNK_SCHEMA = (
    "record_id string, record_type string, refers_to string, target_uri string, declared_bytes long, "
    "chunk_no long, data binary, bytes_so_far long, sha1_so_far string, last boolean, complete boolean"
)


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html", revisit_from: int = 1000
) -> None:
    """Write one record per row to gzipped archives in ``folder``.

    Of rows with equal bodies of at least ``revisit_from`` bytes, the one with
    the largest id is stored as ``response``; the others are ``revisit``
    records that refer to it and hold no body. Shorter bodies are all stored.
    A null body counts as empty, a null URL leaves the target out.
    """
    body = F.coalesce(F.col(body_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), body.alias("body"))
    rows = rows.withColumns({"sha1": F.sha1(F.col("body").cast("binary")), "size": F.octet_length("body")})
    repeated = (
        rows.where(F.col("size") >= revisit_from)
        .groupBy("sha1")
        .agg(F.max("id").alias("stored"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("sha1", "stored")
    )
    rows = rows.join(repeated, "sha1", "left").withColumn("revisit", F.coalesce(F.col("stored") != F.col("id"), F.lit(False)))

    def name(column: str):
        return F.concat(F.lit("<urn:record:"), F.col(column).cast("string"), F.lit(">"))

    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), "size", F.lit(LINE * 2)
    )
    block = F.when(F.col("revisit"), http).otherwise(F.concat(http, "body"))
    # White space and control characters would end the header line.
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    header = F.concat_ws(
        LINE,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name("id")),
        F.lit("WARC-Date: 1970-01-01T00:00:00Z"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.when(F.col("revisit"), F.concat(F.lit("WARC-Refers-To: "), name("stored"))),
        F.when(F.col("revisit"), "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "sha1"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block")),
    )
    records = rows.withColumn("block", block).select(F.concat(header, F.lit(LINE * 2), "block").alias("value"))
    # Two line ends close a record, so archives are text files with that separator.
    records.write.option("lineSep", LINE * 2).option("compression", "gzip").text(folder)


class Stream:
    """Reads a plain or gzipped file forward, in pieces of bounded size."""

    def __init__(self, source: BinaryIO):
        self.source, self.buffer, self.at = source, b"", 0
        self.raw = source.read(CHUNK)
        self.gzip = zlib.decompressobj(wbits=31) if self.raw[:2] == b"\x1f\x8b" else None

    def more(self) -> bool:
        """Add up to about one chunk to the buffer; false at the end of the file."""
        self.buffer, self.at = self.buffer[self.at :], 0
        while True:
            raw = self.raw or self.source.read(CHUNK)
            self.raw = b""
            if self.gzip is None:
                self.buffer += raw
                return bool(raw)
            if self.gzip.eof:
                # Archives may be many gzip members, one after another.
                raw = self.gzip.unused_data + raw
                self.gzip = zlib.decompressobj(wbits=31)
            if not raw:
                return False
            new = self.gzip.decompress(raw, CHUNK)
            self.raw = self.gzip.unconsumed_tail
            if new:
                self.buffer += new
                return True

    def line(self) -> bytes | None:
        """The next line without its end, or none at the end of the file."""
        while (end := self.buffer.find(b"\n", self.at)) < 0:
            if not self.more():
                return None
        found, self.at = self.buffer[self.at : end], end + 1
        return found.rstrip(b"\r")

    def take(self, size: int) -> bytes:
        """At least one and at most ``size`` bytes; nothing at the end of the file."""
        if self.at == len(self.buffer):
            self.more()
        found = self.buffer[self.at : self.at + size]
        self.at += len(found)
        return found


def headers(stream: Stream) -> tuple[dict[str, str], int]:
    """Header fields up to the next empty line, by lower-case name, and the bytes read."""
    fields, size = {}, 0
    while line := stream.line():
        size += len(line) + 2
        key, _, value = line.decode("utf-8", "replace").partition(":")
        fields[key.strip().lower()] = value.strip()
    return fields, size + 2


def record_chunks(stream: Stream, chunk: int) -> Iterator[tuple]:
    """Rows of ``CHUNK_SCHEMA`` for every record with a payload or a reference."""
    while (version := stream.line()) is not None:
        if not version.startswith(b"WARC/"):
            continue
        about, _ = headers(stream)
        left, http = int(about.get("content-length", 0)), {}
        if "application/http" in about.get("content-type", ""):
            http, used = headers(stream)
            left -= used
        declared = int(http.get("content-length", left))
        known = [about.get(k) for k in ("warc-record-id", "warc-type", "warc-refers-to", "warc-target-uri")]
        digest, done, number, complete = hashlib.sha1(), 0, 0, True
        while True:
            parts, want = [], min(chunk, left)
            while want and (part := stream.take(want)):
                parts.append(part)
                want -= len(part)
            data = b"".join(parts)
            digest.update(data)
            done, left, complete = done + len(data), left - len(data), not want
            last = not left or not complete
            sha1 = digest.hexdigest()
            if known[1] == "revisit":
                sha1 = about.get("warc-payload-digest", "").removeprefix("sha1:")
            yield *known, declared, number, data, done, sha1, last, complete
            number += 1
            if last:
                break


def open_stream(uri: str) -> BinaryIO:
    """Open a file of any store that Arrow knows, by its URI as Spark lists it."""
    parts = urlsplit(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem().open_input_stream(unquote(parts.path), compression=None)
    store, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return store.open_input_stream(path, compression=None)


def read_chunks(spark: SparkSession, folder: str, chunk: int = CHUNK) -> DataFrame:
    """The archives in ``folder`` as a table of payload chunks.

    Each record has at least one row. ``chunk_no`` counts from 0, ``data`` holds
    at most ``chunk`` bytes, ``bytes_so_far`` and ``sha1_so_far`` describe the
    payload up to there and ``last`` marks its end. A ``revisit`` has one row
    without data, with the digest of the payload it refers to. ``declared_bytes``
    is the payload's full length. If a file ends inside a record, its last row
    has ``complete`` false. Tasks get whole files; larger archives should be
    split into files that one task can read in good time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * 4 + [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()]
        names = [c.split()[0] for c in CHUNK_SCHEMA.split(", ")]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for path in batch.column(0).to_pylist():
                with open_stream(path) as source:
                    rows, held = [], 0
                    for row in record_chunks(Stream(source), chunk):
                        rows.append(row)
                        held += len(row[6]) + 500
                        if held >= 8 * CHUNK:
                            yield batch_of(rows)
                            rows, held = [], 0
                    if rows:
                        yield batch_of(rows)

    files = spark.read.format("binaryFile").load(folder).select("path")
    return files.mapInArrow(run, CHUNK_SCHEMA)
