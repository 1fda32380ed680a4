"""Web archives: write WARC files, index them first, and read chosen records by byte range.

Tasks write one archive each, every record a gzip member of its own, and
return the index: file, offset, length, URL and digest per record.  Reading
starts from index rows.  Neighbouring records are fetched in one read of up to
``READ_BYTES``; gaps of unwanted records longer than ``GAP_BYTES`` are skipped.

Pages with equal content are stored once.  The page with the largest id holds
the payload as a ``response``; the others are ``revisit`` records that name it.
Rows that repeat that id all hold the payload; pages without id are revisits
where a page with the same content has one.  A null page is an empty payload.

An attempt of a task writes to a file name of its own, so a retried or doubled
task leaves at most a file that no index row mentions.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import urlparse
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharestats.llm.tables import freeze
from sharestats.session import work_dir

READ_BYTES = 8 << 20
GAP_BYTES = 64 << 10
INDEX = ("page_id long, file string, offset long, length long, url string, digest string, "
         "payload_bytes long, record_type string, refers_to long")
DATE = "2000-01-01T00:00:00Z"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if urlparse(path).scheme in ("", "file"):
        return fs.LocalFileSystem(), urlparse(path).path
    return fs.FileSystem.from_uri(path)


def record(url: str | None, payload: bytes, digest: str, page_id: int | None, refers_to: int | None) -> bytes:
    """One compressed WARC record; a revisit carries no payload."""
    revisit = refers_to is not None
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:uuid:{uuid4()}>", f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {' '.join((url or '').split())}", f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Payload-Bytes: {len(payload)}", f"X-Page-ID: {'' if page_id is None else page_id}",
        *([f"X-Refers-To-Page: {refers_to}",
           "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if revisit else []),
        "Content-Type: text/html; charset=utf-8", f"Content-Length: {0 if revisit else len(payload)}"]
    body = b"" if revisit else payload
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 6, mtime=0)


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[:int(headers["Content-Length"])]


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url",
                   html: str = "html") -> DataFrame:
    """Write all pages as WARC records below ``folder``; the index, one row per record."""
    pages = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                         F.coalesce(F.col(html), F.lit("")).alias("html")).withColumn("sha1", F.sha1("html"))
    owners = (pages.groupBy("sha1").agg(F.max("page_id").alias("owner"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    marked = pages.join(owners, "sha1", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("owner")), F.col("owner"))).drop("sha1", "owner")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(folder)
        name, out, at = f"{base}/{uuid4().hex}.warc.gz", None, 0
        try:
            for batch in batches:
                rows = []
                for start in range(batch.num_rows):
                    page = {c: batch.column(c)[start].as_py() for c in ("page_id", "url", "html", "refers_to")}
                    payload = page["html"].encode()
                    digest = digest_of(payload)
                    data = record(page["url"], payload, digest, page["page_id"], page["refers_to"])
                    if out is None:
                        system.create_dir(base, recursive=True)
                        out = system.open_output_stream(name, compression=None)
                    out.write(data)
                    rows.append({"page_id": page["page_id"], "file": name, "offset": at, "length": len(data),
                                 "url": page["url"], "digest": digest, "payload_bytes": len(payload),
                                 "record_type": "response" if page["refers_to"] is None else "revisit",
                                 "refers_to": page["refers_to"]})
                    at += len(data)
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
        finally:
            if out is not None:
                out.close()
    schema = pa.schema([(n, pa.int64() if k == "long" else pa.string())
                        for n, k in (c.split(" ") for c in INDEX.split(", "))])
    return freeze(marked.mapInArrow(write, INDEX))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` rows point to: headers, payload text, and its digest as read."""
    order = Window.partitionBy("file", F.floor(F.col("offset") / READ_BYTES)).orderBy("offset")
    gap = F.col("offset") - F.lag(F.col("offset") + F.col("length")).over(order)
    reads = (index.select("file", "offset", "length")
             .withColumn("new", F.coalesce((gap > GAP_BYTES).cast("int"), F.lit(0)))
             .withColumn("read", F.sum("new").over(order))
             .groupBy("file", F.floor(F.col("offset") / READ_BYTES).alias("block"), "read")
             .agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("records")))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = open_folder(folder)
        for batch in batches:
            for read in batch.select(["file", "records"]).to_pylist():
                first, last = read["records"][0], read["records"][-1]
                with system.open_input_file(read["file"]) as archive:
                    archive.seek(first["offset"])
                    data = archive.read(last["offset"] + last["length"] - first["offset"])
                rows, held = [], 0
                for place in read["records"]:
                    start = place["offset"] - first["offset"]
                    headers, payload = parse(data[start:start + place["length"]])
                    response = headers["WARC-Type"] == "response"
                    rows.append({
                        "page_id": int(headers["X-Page-ID"]) if headers["X-Page-ID"] else None,
                        "url": headers["WARC-Target-URI"], "record_type": headers["WARC-Type"],
                        "payload_bytes": len(payload) if response else int(headers["X-Payload-Bytes"]),
                        "payload_digest": digest_of(payload) if response
                        else headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                        "refers_to": None if response else int(headers["X-Refers-To-Page"]),
                        "payload": payload.decode() if response else None})
                    held += len(payload)
                    if held > READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
    text = ("url", "record_type", "payload_digest", "payload")
    names = ("page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload")
    schema = pa.schema([(n, pa.string() if n in text else pa.int64()) for n in names])
    return reads.mapInArrow(fetch, ", ".join(f"{n} {'string' if n in text else 'long'}" for n in names))


def archive_folder(df: DataFrame) -> str:
    """A new folder for archives in the session's shared folder."""
    return f"{work_dir(df.sparkSession)}/warc-{uuid4().hex}"
