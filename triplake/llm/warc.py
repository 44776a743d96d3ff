"""Web archives (WARC 1.1) written and read as streams.

Archives are read as a table of chunks: a large payload becomes several rows with the
record's id and a chunk number, and each row carries the payload's size and SHA-1
digest up to there.  No task ever holds a whole record, and the last chunk's
digest is that of the whole payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.common import broadcast_if_small, stored
from triplake.session import fresh_dir, ship_package

CHUNK = 1 << 20
#: Payloads from this size on are stored once; equal ones refer to it.
SHARED_BYTES = 1000
CHUNK_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, chunk long, "
    "data binary, payload_bytes long, payload_digest string, last boolean"
)


def write_record(out: BinaryIO, record_id: str, kind: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None) -> None:
    """Write one gzip member; a revisit keeps the headers of its response and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = payload if kind == "response" else b""
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Target-URI": " ".join(uri.split()) if uri else None,
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if kind == "revisit" else None,
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + len(body),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(6, wbits=31)
    out.write(packer.compress(head.encode("utf-8", "replace") + http))
    for at in range(0, len(body), CHUNK):
        out.write(packer.compress(memoryview(body)[at : at + CHUNK]))
    out.write(packer.compress(b"\r\n\r\n") + packer.flush())


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write ``record_id, target_uri, payload, digest, refers_to`` as one archive per task; returns the ``file`` names.

    Records with ``refers_to`` become revisits.  A repeated task writes a new file,
    and only files of tasks that ended are listed.
    """

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder.removeprefix("file:"))
        name, out = f"{uuid.uuid4().hex}.warc.gz", None
        for frame in frames:
            if out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{root}/{name}", compression=None)
            for r in frame.itertuples(index=False):
                refers = r.refers_to if isinstance(r.refers_to, str) else None
                uri = r.target_uri if isinstance(r.target_uri, str) else None
                write_record(out, r.record_id, "revisit" if refers else "response", uri, bytes(r.payload), r.digest, refers)
        if out is not None:
            out.close()
            yield pd.DataFrame({"file": [f"{folder}/{name}"]})

    ship_package(records.sparkSession)
    columns = ["record_id", "target_uri", F.col("payload").cast("binary").alias("payload"), "digest", "refers_to"]
    return stored(records.select(*columns).mapInPandas(write, "file string"))


def header_fields(stream: BinaryIO) -> dict[str, str]:
    """Header lines up to the empty line, by lower-case name."""
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def read_chunks(stream: BinaryIO, chunk: int = CHUNK) -> Iterator[tuple]:
    """Rows of :data:`CHUNK_SCHEMA` of one uncompressed archive; an empty payload is one empty chunk."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        warc = header_fields(stream)
        start = stream.tell()
        http = header_fields(stream)
        left = int(warc["content-length"]) - (stream.tell() - start)
        ids = [warc.get(k, "").strip("<>") or None for k in ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to")]
        if warc["warc-type"] == "revisit":
            digest = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex()
            yield (*ids, 0, b"", int(http["content-length"]), digest, True)
            continue
        sha, size, number = hashlib.sha1(), 0, 0
        while left or not number:
            data = stream.read(min(chunk, left))
            if left and not data:
                raise EOFError("archive ends inside a record")
            sha.update(data)
            size, left = size + len(data), left - len(data)
            yield (*ids, number, data, size, sha.hexdigest(), not left)
            number += 1


def read_archives(files: DataFrame, with_data: bool = True, chunk: int = CHUNK) -> DataFrame:
    """The chunk table of the archives listed in ``file``, one task per archive.

    Without data the chunks' bytes are read for the digests but not returned.
    """
    columns = [part.split()[0] for part in CHUNK_SCHEMA.split(", ")]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for file in (f for frame in frames for f in frame["file"]):
            store, path = fs.FileSystem.from_uri(file) if "://" in file else (fs.LocalFileSystem(), file.removeprefix("file:"))
            rows, held = [], 0
            with store.open_input_file(path) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for row in read_chunks(stream, chunk):
                    rows.append(row if with_data else (*row[:5], None, *row[6:]))
                    held += 200 + len(row[5]) * with_data
                    if held > 8 * CHUNK:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, held = [], 0
            yield pd.DataFrame(rows, columns=columns)

    ship_package(files.sparkSession)
    return files.repartition(max(1, files.count()), "file").mapInPandas(read, CHUNK_SCHEMA)


def with_references(pages: DataFrame, shared_bytes: int = SHARED_BYTES) -> DataFrame:
    """``(id, url, payload, digest, original)`` of ``(id, url, payload)``.

    ``original`` is the largest id among equal payloads of at least ``shared_bytes``
    where that is another row's, else null.  A null payload is empty.  A row with a null
    id refers to a row with an id, if there is one.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    hashed = pages.select("id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    large = hashed.where(F.octet_length("payload") >= shared_bytes)
    groups = large.groupBy(F.col("digest").alias("shared")).agg(F.max("id").alias("original"), F.count("*").alias("rows"))
    repeated = stored(groups.where("rows > 1 AND original IS NOT NULL").drop("rows"))
    joined = hashed.join(broadcast_if_small(repeated), (F.col("digest") == F.col("shared")) & ~F.col("id").eqNullSafe(F.col("original")), "left")
    return joined.drop("shared")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to web archives, read them back and list the records."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload"))
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")))
    records = with_references(pages).select(
        name("id").alias("record_id"), F.col("url").alias("target_uri"), "payload", "digest", F.when(F.col("original").isNotNull(), name("original")).alias("refers_to")
    )
    chunks = read_archives(write_archives(records, fresh_dir(spark, "warc")), with_data=False).where("last")
    number = lambda c: F.expr(f"try_cast(substring({c}, 10) AS bigint)")
    return chunks.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
