"""Web archives (WARC) as tables of chunks.

Pages are written as WARC/1.1 files, one set per task, with each record compressed on its own.
Archives are read as a stream: a payload of any size becomes rows of a record id and a chunk number,
each with the digest of the payload up to there, so no reading task ever holds a whole record. They
are written in slices too, straight from the table's own memory.

Files are opened through Arrow's file systems, which take the same addresses as Spark for local
folders, HDFS, S3 and others.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksync.llm.components import stored
from marksync.llm.words import columns, text_slices
from marksync.session import new_run_dir

FILE_BYTES = 256_000_000
GZIP_LEVEL = 1
GZIP_FORMAT = zlib.MAX_WBITS + 16
CHUNK_BYTES = 1_000_000
DATE = "1970-01-01T00:00:00Z"
RECORD_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES = "path string, records long"
CHUNKS = ("page_id long, record_type string, url string, refers_to long, chunk int, data binary, "
          "payload_bytes long, payload_digest string, last boolean")


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def record(page_id: int | None, url: str | None, payload: bytes | memoryview, refers_to: int | None, date: str) -> Iterator[bytes | memoryview]:
    """One WARC record in pieces: a response with its payload, or a revisit with the HTTP headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    stored_bytes = len(payload) if refers_to is None else 0
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{base32(hashlib.sha1(payload).digest())}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(http) + stored_bytes),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{RECORD_ID}{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    yield b"WARC/1.1\r\n" + head.encode() + b"\r\n" + http
    for start in range(0, stored_bytes, CHUNK_BYTES):
        yield payload[start:start + CHUNK_BYTES]
    yield b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = DATE) -> DataFrame:
    """``pages`` (page_id, url, html) written to WARC files in ``folder``; returns their paths.

    Of pages with equal payloads of ``min_bytes`` or more, that with the greatest id is stored and
    the others refer to it. Only listed files count: a task that was lost and ran again leaves a
    file that no row names. A null html is an empty payload; a null id is written as an empty one
    and never referred to; rows that share their id are records of their own.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.when(F.octet_length("html") >= min_bytes, F.sha1("html")))
    groups = rows.filter("digest is not null").groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    known = rows.join(groups.filter("n > 1").drop("n"), "digest", "left")
    refers_to = F.when(F.coalesce("page_id", F.lit(-1)) != F.col("original"), F.col("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        out, name, records = None, "", 0
        for batch in text_slices(batches, "html"):
            for row, html in zip(batch.drop_columns(["html"]).to_pylist(), batch.column("html"), strict=True):
                if out is None:
                    name, records = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                packer = zlib.compressobj(GZIP_LEVEL, wbits=GZIP_FORMAT)
                for piece in record(row["page_id"], row["url"], memoryview(html.as_buffer()), row["refers_to"], date):
                    out.write(packer.compress(piece))
                out.write(packer.flush())
                records += 1
                if out.tell() >= FILE_BYTES:
                    out.close()
                    out = None
                    yield columns(FILES, [f"{folder}/{name}"], [records])
        if out is not None:
            out.close()
            yield columns(FILES, [f"{folder}/{name}"], [records])

    return stored(known.select("page_id", "url", "html", refers_to.alias("refers_to")).mapInArrow(write, FILES), "archives")


def fields_of(stream: BinaryIO) -> tuple[dict[str, str], int]:
    """A first line and the header fields after it, up to the empty line, by lower-case name; and
    how many bytes they take. There are none at the end of the stream."""
    fields, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if line.strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        elif fields:
            break
    return fields, size


def page_of(record_id: str | None) -> int | None:
    number = (record_id or "").strip("<>").removeprefix(RECORD_ID)
    return int(number) if re.fullmatch(r"-?\d+", number) else None


def chunks_of(stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """The payload of every response and revisit of an archive in rows of ``CHUNKS``. ``payload_bytes``
    and ``payload_digest`` cover the payload up to the end of the chunk; a revisit has one empty
    chunk with those of the payload that it refers to."""
    while head := fields_of(stream)[0]:
        left = int(head["content-length"])
        kind = head.get("warc-type")
        row = {"page_id": page_of(head.get("warc-record-id")), "record_type": kind, "url": head.get("warc-target-uri"),
               "refers_to": page_of(head.get("warc-refers-to")), "chunk": 0, "data": b"", "last": True}
        if kind in ("response", "revisit"):
            http, size = fields_of(stream)
            left -= size
            if kind == "revisit":
                yield row | {"payload_bytes": int(http["content-length"]),
                             "payload_digest": head["warc-payload-digest"].removeprefix("sha1:")}
            else:
                digest, done, number = hashlib.sha1(), 0, 0
                while left or not number:
                    data = stream.read(min(left, chunk_bytes))
                    if left and not data:
                        raise EOFError(f"record {head.get('warc-record-id')} ends {left} bytes early")
                    left -= len(data)
                    done += len(data)
                    digest.update(data)
                    yield row | {"chunk": number, "data": data, "payload_bytes": done,
                                 "payload_digest": base32(digest.digest()), "last": not left}
                    number += 1
        while left > 0 and (data := stream.read(min(left, chunk_bytes))):
            left -= len(data)


def read_archives(files: DataFrame) -> DataFrame:
    """The chunks of the archives whose ``path`` is in ``files``, compressed if it ends in .gz.
    Each file is read by one task."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.int64()),
                            ("chunk", pa.int32()), ("data", pa.binary()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("last", pa.bool_())])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, place = FileSystem.from_uri(path)
                with system.open_input_stream(place) as raw, io.BufferedReader(raw, CHUNK_BYTES) as stream:
                    rows, size = [], 0
                    for row in chunks_of(stream):
                        rows.append(row)
                        size += len(row["data"]) + 500
                        if size > 4 * CHUNK_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("path").repartition(max(1, files.count())).mapInArrow(read, CHUNKS)


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page written to web archives and read back: what became of its payload."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    files = write_archives(pages, new_run_dir(spark, "warc"))
    return read_archives(files).filter("last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
