"""Write web pages to WARC archives in which equal payloads are stored once.

Payload digests are shuffled to find the one response of every group of equal
payloads; all other pages become revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cfdiflow.llm.frames import bounded_batches
from cfdiflow.session import stage

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COMPRESSION = 4


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(record: str | None) -> int | None:
    number = (record or "")[len("<urn:page:"):-1]
    return int(number) if number else None


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record; a revisit has the headers only."""
    block = HTTP_HEAD + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": record_id(page_id), "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").splitlines()), "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Payload-Length": len(payload), "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    if revisit:
        fields |= {"WARC-Refers-To": record_id(refers_to), "WARC-Profile": PROFILE}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record, one at a time."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError("not at the start of a WARC record")
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8").partition(":")
            fields[name] = value.strip()
        block = stream.read(int(fields["Content-Length"]))
        stream.readline(), stream.readline()
        yield fields, block


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages(page_id, url, html)`` to gzip-compressed archives below
    ``folder``, a place that all executors reach; returns ``path, records``.

    Of equal payloads that of the largest page_id is stored, the others refer
    to it; rows that repeat this page_id are stored, too.  A null html is an
    empty payload.  Each attempt of a task has a file of its own, and only
    those of successful ones are returned.
    """
    bounded_batches(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("bigint"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1("html"))
    groups = rows.groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1").drop("n")
    told = rows.join(stage(groups, "payloads"), "digest", "left").select(
        "page_id", "url", "html", "response",
        (F.col("response").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response"))).alias("revisit"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = pafs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        path, count, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for page_id, url, html, response, revisit in zip(*(c.to_pylist() for c in batch.columns)):
                out = out or store.open_output_stream(f"{base}/{path.rpartition('/')[2]}", compression=None)
                packer = zlib.compressobj(COMPRESSION, wbits=31)  # every record is a gzip member
                record = write_record(page_id, url, html.encode("utf-8", "surrogatepass"), response, revisit, date)
                out.write(packer.compress(record) + packer.flush())
                count += 1
        if out:
            out.close()
            yield pa.record_batch([pa.array([path]), pa.array([count])], ["path", "records"])

    return stage(told.mapInArrow(run, "path string, records bigint"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives named in ``archives(path)``.

    Returns ``page_id, url, payload_bytes, payload_digest, record_type,
    refers_to``.  Digest and length of responses are computed from the payload
    that was read, those of revisits are as recorded.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, place = pafs.FileSystem.from_uri(path)
                rows = []
                with io.BufferedReader(store.open_input_stream(place, compression="gzip"), 1 << 20) as stream:
                    for fields, block in read_records(stream):
                        revisit = fields["WARC-Type"] == "revisit"
                        payload = block.partition(b"\r\n\r\n")[2]
                        rows.append((page_of(fields["WARC-Record-ID"]), fields["WARC-Target-URI"],
                                     int(fields["WARC-Payload-Length"]) if revisit else len(payload),
                                     fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
                                     fields["WARC-Type"], page_of(fields.get("WARC-Refers-To"))))
                        if len(rows) == 4096:
                            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                            rows = []
                if rows:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    spread = archives.select("path").repartition(max(1, archives.count()), "path")
    return spread.mapInArrow(run, "page_id bigint, url string, payload_bytes bigint, payload_digest string, "
                                  "record_type string, refers_to bigint")
