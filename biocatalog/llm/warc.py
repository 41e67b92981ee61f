"""WARC archives of web pages, written and read as chunks of records.

No step holds a whole payload in a Python worker: a record is a run of rows
(record, chunk number, bytes), and digests and lengths are carried from chunk
to chunk. Archives are compressed record by record. Their folder is any that
Spark's executors share (local, HDFS, S3 or GCS path).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biocatalog.llm.storage import stored
from biocatalog.operators.joins import hot_keys, join_facts

# Payload bytes per chunk row.
CHUNK_BYTES = 64 * 1024
# Payload bytes returned at once by a reading task.
BATCH_BYTES = 8 << 20
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Records ``record_id, url, payload, payload_bytes, sha1, refers_to`` for
    pages with ``page_id``, ``url`` and ``html`` (null: empty).

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest id keeps its payload and the others refer to it. Payloads are
    equal when their SHA-1 digests and lengths are. A null id is smaller than
    any other; a repeated row of the kept page is kept too."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select("page_id", "url", payload.alias("payload"))
    records = records.withColumn("payload_bytes", F.length("payload").cast("bigint")).withColumn("sha1", F.sha1("payload"))
    same = records.groupBy("sha1", "payload_bytes").agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n"))
    same = stored(same.filter((F.col("n") > 1) & (F.col("payload_bytes") >= least_bytes)), "warc-copies")
    keys = ["sha1", "payload_bytes"]
    found = join_facts(records, same.drop("n"), keys, "left", hot=hot_keys(same, keys, "n"), spread_by=["page_id"])
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response"))
    return found.select(
        _name(F.col("page_id")).alias("record_id"), "url", F.when(refers.isNull(), F.col("payload")).alias("payload"), "payload_bytes", "sha1", F.when(refers.isNotNull(), _name(refers)).alias("refers_to")
    )


def _name(page_id: Column) -> Column:
    return F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")))


def page_of(record: str) -> Column:
    """The page id in a record's name; null for a page without one."""
    return F.nullif(F.substring_index(record, ":", -1), F.lit("")).cast("bigint")


def _base32(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _head(row: dict, date: str) -> bytes:
    """The WARC and HTTP headers of a record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{row['record_id']}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {_UNSAFE.sub(lambda m: f'%{ord(m[0]):02X}', row['url'] or 'urn:unknown')}",
        f"WARC-Payload-Digest: sha1:{_base32(bytes.fromhex(row['sha1']))}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(http) + (0 if revisit else row['payload_bytes'])}",
    ]
    if revisit:
        lines += [f"WARC-Refers-To: <{row['refers_to']}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return ("\r\n".join(lines) + "\r\n\r\n").encode() + http


def write_archives(records: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write records (see :func:`mark_revisits`) as ``.warc.gz`` files, one per
    task, and return the list of finished files (``archive, records``). Each
    attempt of a task writes a file of its own, and only those of attempts that
    ended well are listed."""
    size = F.coalesce(F.length("payload"), F.lit(0))
    chunks = F.transform(
        F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((size - 1) / chunk_bytes).cast("int"))),
        lambda i: F.substring(F.coalesce("payload", F.lit(b"")), i * chunk_bytes + 1, F.lit(chunk_bytes)),
    )
    rows = records.select("record_id", "url", "payload_bytes", "sha1", "refers_to", F.posexplode(chunks).alias("chunk", "data"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        path, count, member = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, None
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    if row["chunk"] == 0:
                        if member:
                            out.write(member.compress(b"\r\n\r\n") + member.flush())
                        member, count = zlib.compressobj(wbits=31), count + 1
                        out.write(member.compress(_head(row, date)))
                    out.write(member.compress(row["data"]))
            if member:
                out.write(member.compress(b"\r\n\r\n") + member.flush())
        yield pa.record_batch([[path], pa.array([count], pa.int64())], ["archive", "records"])

    return stored(rows.mapInArrow(write, "archive string, records bigint"), "warc-archives")


def _headers(stream) -> tuple[dict[str, str], int]:
    """Header fields up to the blank line, by lower-case name, and their bytes."""
    found, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if line == b"\r\n":
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found, size


def chunks(stream, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """The chunks of all response and revisit records of an uncompressed archive
    stream, each with the payload's length and digest up to its end. A record
    without payload has one empty chunk; a revisit reports the length and digest
    of the payload that it refers to."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head, _ = _headers(stream)
        left = int(head.get("content-length", 0))
        kind = head.get("warc-type")
        if kind not in ("response", "revisit"):
            while left > 0 and (data := stream.read(min(left, chunk_bytes))):
                left -= len(data)
            continue
        http, size = _headers(stream)
        left -= size
        said = head.get("warc-payload-digest", "").removeprefix("sha1:")
        row = {"record_id": head["warc-record-id"].strip("<>"), "record_type": kind, "refers_to": head.get("warc-refers-to", "").strip("<>") or None}
        if kind == "revisit":
            yield row | {"chunk": 0, "last": True, "payload_bytes": int(http.get("content-length", 0)), "payload_digest": said, "intact": True, "data": b""}
            continue
        digest, total, number = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(left, chunk_bytes))
            if left and not data:
                raise EOFError(f"the archive ends within {row['record_id']}")
            left, total = left - len(data), total + len(data)
            digest.update(data)
            now = _base32(digest.digest())
            yield row | {"chunk": number, "last": not left, "payload_bytes": total, "payload_digest": now, "intact": bool(left) or now == said, "data": data}
            number += 1
            if not left:
                break


CHUNK_SCHEMA = "record_id string, record_type string, refers_to string, chunk int, last boolean, payload_bytes bigint, payload_digest string, intact boolean"


def read_archives(spark: SparkSession, archives: DataFrame, with_data: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk rows (see :func:`chunks`) of the listed archives, one task per
    archive; ``with_data=False`` leaves the bytes out. ``intact`` is false on the
    last chunk of a payload whose digest differs from the recorded one."""
    names = [field.split()[0] for field in CHUNK_SCHEMA.split(", ")] + ["data"] * with_data

    def batch(rows: list[dict]) -> pa.RecordBatch:
        kinds = {"chunk": pa.int32(), "last": pa.bool_(), "intact": pa.bool_(), "payload_bytes": pa.int64(), "data": pa.binary()}
        return pa.record_batch([pa.array([r[n] for r in rows], kinds.get(n, pa.string())) for n in names], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for found in batches for path in found.column("archive").to_pylist()):
            store, at = fs.FileSystem.from_uri(path)
            rows, size = [], 0
            with store.open_input_stream(at, compression=None) as raw, gzip.open(raw) as stream:
                for row in chunks(stream, chunk_bytes):
                    rows.append(row)
                    size += len(row["data"]) * with_data + 200
                    if size > BATCH_BYTES:
                        yield batch(rows)
                        rows, size = [], 0
            yield batch(rows)

    tasks = max(1, archives.count())
    return archives.select("archive").repartitionByRange(tasks, "archive").mapInArrow(read, CHUNK_SCHEMA + ", data binary" * with_data)
