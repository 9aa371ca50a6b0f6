"""Uploaded files: classification, ZIP expansion and the document corpus.

An upload is one file of a batch.  Loose ``.xml`` files are documents as they
are; ``.zip`` archives are opened on the executors and each ``.xml`` member
becomes a document.  Every other file is rejected.
"""

from __future__ import annotations

import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

from cfdiflow.functions.joins import bounded_broadcast

MEMBER_SCHEMA = StructType([
    StructField("upload_id", LongType()),
    StructField("batch_id", StringType()),
    StructField("received_at", TimestampNTZType()),
    StructField("file_name", StringType()),
    StructField("member_index", IntegerType()),
    StructField("member_name", StringType()),
    StructField("content", BinaryType()),
])


# The archive reader runs in Python workers, which need not have this package
# installed: ship this module's functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def upload_kind(file_name: Column) -> Column:
    """'xml', 'zip' or 'rejected' from the file-name suffix, in any letter case."""
    lower = F.lower(file_name)
    return (F.when(lower.endswith(".xml"), F.lit("xml"))
            .when(lower.endswith(".zip"), F.lit("zip"))
            .otherwise(F.lit("rejected")))


def scan_uploads(uploads: DataFrame) -> DataFrame:
    """Classify every upload by its name; content is not inspected."""
    kind = upload_kind(F.col("file_name"))
    return uploads.select(
        "upload_id", "batch_id", "file_name",
        kind.alias("kind"),
        (kind != F.lit("rejected")).alias("accepted"),
        F.coalesce(F.length("content").cast("bigint"), F.lit(0).cast("bigint")).alias("size_bytes"),
    )


# What zipfile raises for damaged, encrypted or unsupported archives and members.
UNREADABLE = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, struct.error, ValueError, OSError, EOFError,
              NotImplementedError, RuntimeError)
# Members are passed on once so many, or so many bytes of them, are unpacked.
MEMBERS_PER_BATCH, BYTES_PER_BATCH = 256, 64 << 20


def _xml_members(content: bytes) -> Iterator[tuple[int, str, bytes]]:
    """(index, name, bytes) of every readable ``.xml`` member of one archive,
    unpacked one at a time."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        entries = archive.infolist()
    except UNREADABLE:
        return
    for index, info in enumerate(entries):
        if info.is_dir() or not info.filename.lower().endswith(".xml"):
            continue
        try:
            data = archive.read(info)
        except UNREADABLE:
            continue
        yield index, info.filename, data


def _member_rows(archives: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of the ``.xml`` members of (upload_id, batch_id,
    received_at, file_name, content) archives; a large archive's members are
    passed on in several batches, so they never pile up in memory."""
    rows = {f.name: [] for f in MEMBER_SCHEMA.fields}
    held = 0
    for upload_id, batch_id, received_at, file_name, content in archives:
        if content is None:
            continue
        for index, name, data in _xml_members(content):
            rows["upload_id"].append(upload_id)
            rows["batch_id"].append(batch_id)
            rows["received_at"].append(received_at)
            rows["file_name"].append(file_name)
            rows["member_index"].append(index)
            rows["member_name"].append(name)
            rows["content"].append(data)
            held += len(data)
            if len(rows["upload_id"]) >= MEMBERS_PER_BATCH or held >= BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pydict(rows, schema=_ARROW_SCHEMA)
                rows, held = {f.name: [] for f in MEMBER_SCHEMA.fields}, 0
    if rows["upload_id"]:
        yield pa.RecordBatch.from_pydict(rows, schema=_ARROW_SCHEMA)


def _archive_tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    cols = batch.select(["upload_id", "batch_id", "received_at", "file_name", "content"]).to_pydict()
    return zip(cols["upload_id"], cols["batch_id"], cols["received_at"], cols["file_name"], cols["content"])


def _expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _member_rows(_archive_tuples(batch))


def _document_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Loose XML rows pass through as Arrow slices (never converted to Python
    objects); archives are opened and replaced by their members."""
    for batch in batches:
        kind = batch.column("kind")
        loose = batch.filter(pc.equal(kind, "xml"))
        if loose.num_rows:
            n = loose.num_rows
            yield pa.RecordBatch.from_arrays(
                [loose.column("upload_id"), loose.column("batch_id"), loose.column("received_at"),
                 loose.column("file_name"), pa.array([-1] * n, pa.int32()), pa.array([""] * n, pa.string()),
                 loose.column("content")], schema=_ARROW_SCHEMA)
        archives = batch.filter(pc.equal(kind, "zip"))
        if archives.num_rows:
            yield from _member_rows(_archive_tuples(archives))


_ARROW_SCHEMA = pa.schema([
    ("upload_id", pa.int64()), ("batch_id", pa.string()), ("received_at", pa.timestamp("us")),
    ("file_name", pa.string()),
    ("member_index", pa.int32()), ("member_name", pa.string()), ("content", pa.binary()),
])


def expand_archives(uploads: DataFrame) -> DataFrame:
    """One row per ``.xml`` member of every ``.zip`` upload, in archive order.

    The archive is opened inside the task that reads it; only archives travel
    to Python, and members come back as Arrow batches.  Nested archives and
    other members are not opened.
    """
    archives = uploads.where(upload_kind(F.col("file_name")) == "zip").select(
        "upload_id", "batch_id", "received_at", "file_name", "content")
    return archives.mapInArrow(_expand_batches, MEMBER_SCHEMA)


def spread_for_parsing(uploads: DataFrame) -> DataFrame:
    """Spread uploads over the cluster before CPU-heavy parsing.

    A scan yields one task per file split; a table stored as a few large
    row groups would parse in a few tasks.  When the scan has fewer
    partitions than the cluster's parallelism, rows are hash-partitioned by
    upload id (a small shuffle, since the table is then small); a wide scan
    is left as it is, so large tables never shuffle their bytes for this.
    """
    spark = uploads.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if uploads.rdd.getNumPartitions() < parallelism:
        return uploads.repartition(parallelism, "upload_id")
    return uploads


def raw_documents(uploads: DataFrame) -> DataFrame:
    """The document corpus: loose XML uploads plus XML members of archives.

    Columns: upload_id, member_name ('' for a loose file), member_index (-1 for
    a loose file), batch_id, received_at, file_name, content.

    The upload table is read once: every accepted upload goes through one
    Arrow pass in which loose files are passed on as they are and archives
    are expanded, so the bytes are scanned a single time.
    """
    return _documents(spread_for_parsing(uploads))


def document_files(uploads: DataFrame, wanted: DataFrame) -> DataFrame:
    """``upload_id, member_name, content`` of the documents in
    ``wanted(upload_id, member_name)``: only their uploads' bytes are opened."""
    keys = wanted.select("upload_id", "member_name").distinct()
    needed = uploads.join(bounded_broadcast(keys.select("upload_id").distinct()), "upload_id", "left_semi")
    return _documents(needed).select("upload_id", "member_name", "content").join(
        bounded_broadcast(keys), ["upload_id", "member_name"], "left_semi")


def _documents(uploads: DataFrame) -> DataFrame:
    accepted = uploads.select("upload_id", "batch_id", "received_at", "file_name", "content",
                              upload_kind(F.col("file_name")).alias("kind")) \
        .where(F.col("kind") != "rejected")
    return accepted.mapInArrow(_document_batches, MEMBER_SCHEMA).select(
        "upload_id", "member_name", "member_index", "batch_id", "received_at", "file_name", "content")
