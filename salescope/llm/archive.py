"""Writing pages to WARC files and reading them back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATE = "2024-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "file string, offset long, length long, page_id long"
RECORD = ("page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
          "record_type string, refers_to long")


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def record_name(page: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page is None else page}:{digest}>"


def member(page: int | None, url: str | None, digest: str, size: int, payload: bytes,
           refers_to: int | None = None, revisit: bool = False) -> bytes:
    """One record as a gzip member. The same page always gives the same bytes.

    A revisit holds the HTTP header alone, which still tells the payload's length.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    fields = [f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_name(page, digest)}",
              f"WARC-Date: {DATE}", "Content-Type: application/http; msgtype=response",
              f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {len(http) + len(payload)}"]
    if url is not None:
        fields.append("WARC-Target-URI: " + re.sub(r"[\r\n]", " ", url))
    if revisit:
        fields += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {record_name(refers_to, digest)}"]
    head = "\r\n".join(["WARC/1.1", *fields, "", ""]).encode()
    return gzip.compress(head + http + payload + b"\r\n\r\n", 5, mtime=0)


def shard_bounds(pages: DataFrame, shard_bytes: int) -> np.ndarray:
    """Page ids that begin a new shard, from a fixed sample of ids, so every run has the same."""
    size = pages.agg(F.count("*"), F.sum(F.octet_length("html"))).first()
    shards = max(1, -(-(size[1] or 0) // shard_bytes))
    every = max(1, size[0] // (50 * shards))
    ids = (pages.where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0).select("page_id").dropna()
           .distinct().toArrow()["page_id"].to_numpy())
    ids = np.sort(ids)
    return np.unique(ids[np.arange(1, shards) * len(ids) // shards]) if len(ids) else ids


def write(pages: DataFrame, path: str, shard_bytes: int = 64 << 20, file_bytes: int = 1 << 30,
          revisit_from: int = 0) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id, url, html``) in order of ``page_id``.

    Records are dealt to shards by ranges of ``page_id``, and a shard's file is
    closed once it has ``file_bytes``. The payload is the page in UTF-8 (NULL:
    empty). Of equal payloads of at least ``revisit_from`` bytes the one with
    the largest ``page_id`` is a response and the others are revisits of it;
    repeated rows with that id are responses too, and a NULL id comes first.

    Each file is written under a temporary name and then renamed. The manifest
    in ``<path>/manifest`` comes last and lists the place of every record; what
    a lost task leaves behind is in no manifest. Returns the manifest.
    """
    spark = pages.sparkSession
    bounds = spark.sparkContext.broadcast(shard_bounds(pages, shard_bytes))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                ids, urls = rows.column(0).to_pylist(), rows.column(1).to_pylist()
                payloads = [(text or "").encode() for text in rows.column(2).to_pylist()]
                digests = [hashlib.sha1(own).digest() for own in payloads]
                shards = [0 if page is None else int(np.searchsorted(bounds.value, page, side="right"))
                          for page in ids]
                members = [member(page, url, base32(digest), len(own), own)
                           for page, url, digest, own in zip(ids, urls, digests, payloads, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(digests), pa.array([len(own) for own in payloads]),
                     pa.array(shards, pa.int32()), pa.array(members, pa.binary())],
                    names=["page_id", "url", "digest", "size", "shard", "member"])

    records = pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        compress, "page_id long, url string, digest binary, size long, shard int, member binary")
    digests = (pages.select("page_id", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
               .where(F.length("payload") >= revisit_from).groupBy(F.unhex(F.sha1("payload")).alias("digest"))
               .agg(F.max("page_id").alias("newest"), F.count("*").alias("copies")).where("copies > 1"))
    joined = records.join(digests.select("digest", "newest"), "digest", "left")
    later = F.coalesce(F.col("page_id") < F.col("newest"), F.col("newest").isNotNull())
    placed = joined.select(
        "shard", "page_id", "url", "digest", "size", F.when(later, F.col("newest")).alias("refers_to"),
        F.when(~later, F.col("member")).alias("member"))
    ordered = (placed.repartitionByRange(len(bounds.value) + 1, "shard")
               .sortWithinPartitions("shard", "page_id", "digest", "url"))
    folder = f"{path}/data"

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        shard, number, target, index = None, 0, None, []

        def close() -> pa.RecordBatch:
            target.close()
            name = f"shard-{shard:06d}-{number:04d}.warc.gz"
            system.move(temporary, f"{root}/{name}")
            return pa.RecordBatch.from_arrays(
                [pa.array([name] * len(index)), *(pa.array(column, pa.int64()) for column in zip(*index, strict=True))],
                names=["file", "offset", "length", "page_id"])

        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                for row in batch.slice(start, 500).to_pylist():
                    if target and (row["shard"] != shard or target.tell() >= file_bytes):
                        yield close()
                        number, target = number + 1 if row["shard"] == shard else 0, None
                    if not target:
                        shard, index = row["shard"], []
                        temporary = f"{root}/_{uuid.uuid4().hex}.tmp"
                        target = system.open_output_stream(temporary)
                    content = row["member"] or member(row["page_id"], row["url"], base32(row["digest"]),
                                                      row["size"], b"", row["refers_to"], True)
                    index.append((target.tell(), len(content), row["page_id"]))
                    target.write(content)
        if target:
            yield close()

    ordered.mapInArrow(store, INDEX).write.parquet(f"{path}/manifest")
    return spark.read.parquet(f"{path}/manifest")


def read(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records that the manifest of ``path`` lists. A revisit has no payload of its own;
    its length and digest are those of the page it revisits."""
    folder = f"{path}/data"

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                records = []
                for row in batch.slice(start, 500).to_pylist():
                    if row["file"] != name:
                        name, source = row["file"], system.open_input_file(f"{root}/{row['file']}")
                    source.seek(row["offset"])
                    records.append(parse(gzip.decompress(source.read(row["length"])), payloads))
                kinds = (pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*records, strict=True), kinds, strict=True)],
                    names=["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return spark.read.parquet(f"{path}/manifest").mapInArrow(load, RECORD)


def parse(record: bytes, payloads: bool) -> tuple:
    """Fields of one record; a response's length and digest come from its payload itself."""
    head, http, rest = record.split(b"\r\n\r\n", 2)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = lambda name: int(found) if (found := fields[name].split(":")[2]) else None
    if fields["WARC-Type"] == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        return (page("WARC-Record-ID"), fields.get("WARC-Target-URI"), None, size, digest, "revisit",
                page("WARC-Refers-To"))
    payload = rest[:-4]
    digest = base32(hashlib.sha1(payload).digest())
    return (page("WARC-Record-ID"), fields.get("WARC-Target-URI"), payload if payloads else None,
            len(payload), digest, "response", None)
