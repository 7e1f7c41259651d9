"""Write web pages to WARC archives, and read archives back sequentially.

Every record is a gzip member of its own. A page whose payload equals another page's is written as a
``revisit`` record that refers to it and holds no payload. Payloads are compared by SHA-1, as the format's
own identical-payload profile does.

Archives go to a folder that every executor can reach, as a URI or an absolute path. A task that runs again
writes another file; the list of archives names only the files of tasks that ended well.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_GZIP = 31  # zlib's number for a gzip header around the largest window
_READ_BYTES = 1 << 20
# A batch of records goes back to Spark when its payloads reach this size.
_BATCH_BYTES = 8 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "record_id string, record_type string, url string, refers_to string, "
    "payload binary, payload_bytes bigint, payload_digest string, verified boolean"
)
_RECORDS = pa.schema(
    [
        *[(name, pa.string()) for name in ("record_id", "record_type", "url", "refers_to")],
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("verified", pa.bool_()),
    ]
)


def digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(key: str) -> str:
    return f"<urn:record:{quote(key, safe='')}>"


def format_record(key: str, url: str | None, payload: bytes, original: str | None, date: str) -> bytes:
    """One uncompressed record: a response, or a revisit of the record whose key is ``original``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _record_id(key),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="".join(map(chr, range(0x21, 0x7F)))),
        "WARC-Refers-To": None if original is None else _record_id(original),
        "WARC-Profile": None if original is None else _PROFILE,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(record: bytes) -> dict:
    """The fields of one uncompressed record; ``verified`` tells whether its digests hold."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = int(fields["content-length"])
    if not head.startswith(b"WARC/") or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"not a whole WARC record: {head[:80]!r}")
    block = rest[:length]
    http, _, payload = block.partition(b"\r\n\r\n")
    whole = fields["warc-type"] != "revisit"
    own_key = lambda name: unquote(fields[name].removeprefix("<urn:record:").removesuffix(">")) if name in fields else None
    expected = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    return {
        "record_id": own_key("warc-record-id"),
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "refers_to": own_key("warc-refers-to"),
        "payload": payload if whole else None,
        "payload_bytes": len(payload) if whole else int(_fields(http).get("content-length", 0)),
        "payload_digest": expected,
        "verified": fields.get("warc-block-digest") == f"sha1:{digest(block)}" and (not whole or expected == digest(payload)),
    }


def read_records(archive: BinaryIO) -> Iterator[dict]:
    """The records of an archive one after another, inflating a member at a time."""
    data = archive.read(_READ_BYTES)
    while data:
        member, record = zlib.decompressobj(_GZIP), bytearray()
        while not member.eof:
            if not data:
                raise EOFError("the archive ends within a record")
            record += member.decompress(data)
            data = member.unused_data or archive.read(_READ_BYTES)
        yield parse_record(bytes(record))


def write_archives(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 0
) -> DataFrame:
    """Write one record per row of ``pages``; returns the list of archives (path, records).

    Among rows with equal payloads of at least ``least_bytes`` bytes, that with the largest key is the
    response and the others revisit it. A null payload is empty, a null URL is left out, and rows that share
    key and payload are written as often as they come. An empty table gives no archive.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), content.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    copies = (
        rows.where(F.octet_length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("key").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "original")
    )
    original = F.when(F.col("original") != F.col("key"), F.col("original")).cast("string")
    records = rows.join(copies, "digest", "left").select(F.col("key").cast("string"), "url", "payload", original.alias("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        task = TaskContext.get()
        path, count, out = f"{root}/part-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz", 0, None
        for batch in batches:
            for values in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(path, compression=None)
                member = zlib.compressobj(wbits=_GZIP)
                out.write(member.compress(format_record(*values, date)) + member.flush())
                count += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    listing = f"{folder}/archives"
    records.mapInArrow(write, "path string, records bigint").write.parquet(listing)
    return pages.sparkSession.read.parquet(listing)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives that ``write_archives`` listed in ``folder``, each archive in one task."""
    archives = spark.read.parquet(f"{folder}/archives")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with store.open_input_stream(path, compression=None) as archive:
                    records, size = [], 0
                    for record in read_records(archive):
                        records.append(record)
                        size += len(record["payload"] or b"")
                        if size >= _BATCH_BYTES or len(records) >= 10_000:
                            yield pa.RecordBatch.from_pylist(records, _RECORDS)
                            records, size = [], 0
                    yield pa.RecordBatch.from_pylist(records, _RECORDS)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, RECORDS)
