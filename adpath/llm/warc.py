"""Writes web pages as WARC archives and reads them back.

Records are sorted by key and dealt to shards by key range. The ranges follow
from the data alone, so a rerun writes the same records to the same files. Each
record is a gzip member of its own, and a file that reaches its compressed size
is closed and the next one begun.

Tasks write under temporary names in a folder of the run. Only when all have
ended are the files of the successful attempts renamed, and a manifest that lists
them is written last. Readers follow the manifest, so they never see files of a
lost or repeated task.

Folders can be on any file system that pyarrow knows, such as HDFS or S3; driver
and executors must share it.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import zlib
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpath.llm.components import saved

MANIFEST = "manifest.json"
RANGES = 4096
_READ = 1 << 20


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(key: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit without payload where ``refers_to`` is given."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if key is None else key}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", url or ""),
        "Content-Type": "application/http;msgtype=response",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
    }
    if refers_to is not None:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    head["Content-Length"] = str(len(block))
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in head.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def _shards(pages: DataFrame, key: str, size: Column, shard_bytes: int) -> Column:
    """Shard number by key range, from the bytes in ``RANGES`` equal stretches of the keys."""
    low, high = pages.agg(F.min(key), F.max(key)).first()
    if low is None:
        return F.lit(0)
    width = (high - low) // RANGES + 1
    stretch = F.floor((F.coalesce(key, F.lit(low)) - low) / width).cast("int")
    held = {row[0]: row[1] for row in pages.groupBy(stretch).agg(F.sum(size)).collect()}
    total, shard = 0, []
    for i in range(RANGES):
        shard.append(total // shard_bytes)
        total += held.get(i, 0)
    return F.get(F.lit(shard), stretch)


def write_warc(
    pages: DataFrame, folder: str, min_revisit_bytes: int = 0, file_bytes: int = 64_000_000,
    shard_bytes: int = 32_000_000, date: str = "2025-01-01T00:00:00Z",
) -> list[str]:
    """Writes a record per page into ``folder`` and returns the names of the archives.

    Needs ``page_id`` (whole number), ``url`` and ``html``; the payload is the html
    in UTF-8, empty for null. Of pages with equal payloads of ``min_revisit_bytes``
    or more, the one with the smallest id is written in full, and the others as
    revisits of it. Pages with one id and payload revisit themselves after the
    first; pages without an id are always written in full. ``folder`` must not hold
    an archive yet. Files end after the record that reaches ``file_bytes``.
    """
    files, root = _file_system(folder)
    if files.get_file_info(f"{root}/{MANIFEST}").type != fs.FileType.NotFound:
        raise FileExistsError(f"{folder} holds an archive")
    body = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", body.alias("payload"))
    light = rows.select("page_id", F.octet_length("payload").alias("size"), F.sha1("payload").alias("sha1")).where("page_id IS NOT NULL")
    first = saved(light.where(F.col("size") >= min_revisit_bytes).groupBy("sha1").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1"))
    again = light.join(first, "sha1").where("page_id <> first_id").select("page_id", "sha1", "first_id").distinct()
    shard = _shards(rows, "page_id", F.octet_length("payload"), shard_bytes)
    # A page's decision is sorted in before the page itself, so pages are shuffled only once.
    sent = rows.select(shard.alias("shard"), "page_id", F.lit(1).alias("order"), "url", "payload", F.lit(None).cast("string").alias("sha1"), F.lit(None).cast("long").alias("first_id"))
    sent = sent.union(again.select(shard, "page_id", F.lit(0), F.lit(None), F.lit(None), "sha1", "first_id"))
    shards = (sent.agg(F.max("shard")).first()[0] or 0) + 1
    attempt_folder = f"_writing-{uuid4().hex}"
    files.create_dir(f"{root}/{attempt_folder}", recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _file_system(folder)
        out, shard, roll, size, done = None, None, 0, 0, []
        page, revisits, seen = None, {}, set()

        def close() -> None:
            if out is not None:
                out.close()
                done[-1]["bytes"] = size

        for batch in batches:
            for row in (r for i in range(0, batch.num_rows, 64) for r in batch.slice(i, 64).to_pylist()):
                if row["page_id"] != page:
                    page, revisits, seen = row["page_id"], {}, set()
                if row["order"] == 0:
                    revisits[row["sha1"]] = row["first_id"]
                    continue
                if row["shard"] != shard or size >= file_bytes:
                    close()
                    roll = roll + 1 if row["shard"] == shard else 0
                    shard, size = row["shard"], 0
                    temporary = f"{attempt_folder}/{uuid4().hex}"
                    out = files.open_output_stream(f"{root}/{temporary}", compression=None)
                    done.append({"name": f"part-{shard:06d}-{roll:04d}.warc.gz", "temporary": temporary, "records": 0, "bytes": 0})
                sha1 = hashlib.sha1(row["payload"])
                refers_to = revisits.get(sha1.hexdigest())
                if refers_to is None and page is not None and len(row["payload"]) >= min_revisit_bytes and sha1.digest() in seen:
                    refers_to = page
                seen.add(sha1.digest())
                digest = base64.b32encode(sha1.digest()).decode()
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                data = packer.compress(record(page, row["url"], row["payload"], digest, refers_to, date)) + packer.flush()
                out.write(data)
                size += len(data)
                done[-1]["records"] += 1
        close()
        yield pa.RecordBatch.from_pylist(done, pa.schema([("name", pa.string()), ("temporary", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    written = (
        sent.repartitionById(shards, "shard")
        .sortWithinPartitions("shard", "page_id", "order", F.sha1("payload"), "url")
        .mapInArrow(write, "name string, temporary string, records long, bytes long")
        .collect()
    )
    listed = sorted((row.asDict() for row in written), key=lambda row: row["name"])
    for row in listed:
        files.move(f"{root}/{row.pop('temporary')}", f"{root}/{row['name']}")
    files.delete_dir(f"{root}/{attempt_folder}")
    with files.open_output_stream(f"{root}/_{MANIFEST}") as out:
        out.write(json.dumps(listed, indent=1).encode())
    files.move(f"{root}/_{MANIFEST}", f"{root}/{MANIFEST}")
    return [row["name"] for row in listed]


def _records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record; one record is held at a time."""
    unpacker, data, rest = zlib.decompressobj(31), [], b""
    while chunk := rest or stream.read(_READ):
        data.append(unpacker.decompress(chunk))
        rest = unpacker.unused_data
        if unpacker.eof:
            head, _, block = b"".join(data).partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield fields, block[: int(fields["Content-Length"])]
            unpacker, data = zlib.decompressobj(31), []
    if data:
        raise ValueError("the archive ends within a record")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the archives that the folder's manifest lists.

    Returns ``page_id, url, record_type, refers_to, payload_bytes, payload_digest,
    payload``; revisits have no payload of their own, but its size and digest.
    Blocks and payloads that don't match their digests are errors.
    """
    files, root = _file_system(folder)
    with files.open_input_stream(f"{root}/{MANIFEST}", compression=None) as source:
        names = [row["name"] for row in json.loads(source.read())]
    kinds = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
         ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    )

    def key(text: str | None) -> int | None:
        number = (text or "")[len("<urn:page:") : -1]
        return int(number) if number else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _file_system(folder)
        for name in (n for batch in batches for n in batch.column("name").to_pylist()):
            rows, held = [], 0
            with files.open_input_stream(f"{root}/{name}", compression=None) as stream:
                for head, block in _records(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest, full = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"] == "response"
                    if head["WARC-Block-Digest"] != f"sha1:{_digest(block)}" or full and digest != _digest(payload):
                        raise ValueError(f"{name}: {head['WARC-Record-ID']} doesn't match its digest")
                    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    values = (key(head["WARC-Record-ID"]), head["WARC-Target-URI"], head["WARC-Type"], key(head.get("WARC-Refers-To")), size, digest, payload if full else None)
                    rows.append(dict(zip(kinds.names, values)))
                    held += len(block)
                    if held > 8 * _READ:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, kinds)

    listed = spark.createDataFrame([(i, name) for i, name in enumerate(names)], "number int, name string")
    columns = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    return listed.repartitionById(max(1, len(names)), "number").mapInArrow(read, columns)
