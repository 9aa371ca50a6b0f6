"""Importing vendor bills continuously from the upload table read as a stream.

Two streams follow each other.  The first parses, prices and validates what
arrived and writes it to the ledger's folder, one partition per micro-batch.  The
second reads these verdicts and keeps, in Spark's state store, the first bookable
document of every UUID; all later ones are refused, however late they come.  So
neither reads the ledger written so far, and a micro-batch takes as long after
years as on the first day.

Credit notes refer to the stored ledger only, as in one import over all uploads.
The checkpoints record what was consumed; a micro-batch replayed after a failure
overwrites its own partitions, so a restart never books a document twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cfdiflow import session
from cfdiflow.functions.text import is_blank
from cfdiflow.operators import booking as B
from cfdiflow.operators.documents import DOC_KEY, parse_documents
from cfdiflow.plans.imports import write_vendor_bills
from cfdiflow.plans.vendor import VendorStage
from cfdiflow.sources.tables import UPLOADS_DDL
from cfdiflow.sources.uploads import raw_documents

# Booking order of a stream: arrival time, then upload and member.
ARRIVAL_ORDER = ("received_at", "upload_id", "member_name")
# Each micro-batch has 2^36 invoice ids for documents whose id doesn't follow from their key.
ARRIVAL_ID_BITS = 36


def upload_stream(spark: SparkSession, directory: str, file_glob: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of upload rows in ``directory`` as a stream, with
    the declared schema; ``file_glob`` selects the files."""
    reader = spark.readStream.schema(UPLOADS_DDL).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(directory)


def first_bookable(verdicts: DataFrame) -> DataFrame:
    """``uuid, arrival, first`` for a stream of verdicts with their ``arrival``,
    the number of the micro-batch that brought them.

    ``first`` is the first bookable document ever seen with the UUID, kept as
    state.  A row without UUID names each arrival among the verdicts.
    """
    place = F.when(F.col("state") == "pending", F.struct("arrival", *ARRIVAL_ORDER))
    uuid = F.when(~is_blank(F.col("uuid")), F.struct(F.col("uuid"), F.lit(-1).alias("arrival")))
    keys = F.array_compact(F.array(uuid, F.struct(F.lit("").alias("uuid"), F.col("arrival"))))
    rows = verdicts.select(F.explode(keys).alias("key"), place.alias("place"))
    return rows.groupBy(F.col("key.uuid").alias("uuid"), F.col("key.arrival").alias("arrival")).agg(F.min("place").alias("first"))


def run_inbox(spark: SparkSession, folder: str, ledger_path: str, checkpoint: str,
              acting_company_id: int = 1, allowed_company_ids: Sequence[int] = (1, 2),
              uploads_dir: str | None = None, uploads_glob: str | None = None,
              max_files_per_trigger: int | None = None) -> None:
    """Consume every upload available now and book it; returns when done.

    Master data (partners, products, taxes, currencies, the stored ledger)
    is read from ``folder``; uploads are the files of ``uploads_dir``
    matching ``uploads_glob`` (default: the folder's upload table).

    All files that wait are one micro-batch, booked by time of arrival.  With
    ``max_files_per_trigger`` a backlog takes several, and of two copies of an
    invoice in different ones that in the earlier file is booked.
    """
    source, glob = uploads_dir or folder, uploads_glob or "*.parquet"
    if uploads_dir is None:
        # Spark writes a table as a folder of files; a single file is one, too.
        table = f"{folder.rstrip('/')}/cfdi_uploads.parquet"
        found = spark.read.schema(UPLOADS_DDL).parquet(table).select("_metadata.file_name").first()
        if found and found["file_name"] == "cfdi_uploads.parquet":
            glob = "cfdi_uploads.parquet"
        else:
            source = table

    def path(name: str, arrival: int) -> str:
        return f"{ledger_path}/_arrivals/{name}/arrival={arrival}"

    def stage_for(docs: DataFrame) -> VendorStage:
        return VendorStage(spark, folder, acting_company_id, allowed_company_ids, docs=docs)

    def receive(batch: DataFrame, arrival: int) -> None:
        session.stage(batch.select(F.input_file_name().alias("file")).distinct(), "files", path("files", arrival))
        docs = session.stage(parse_documents(raw_documents(batch)), "documents", path("documents", arrival))
        stage_for(docs).materialize(lambda df, name: session.stage(df, name, path(name, arrival)))

    def book(firsts: DataFrame, _: int) -> None:
        firsts = session.stage(firsts, "first_bookable")
        known = firsts.where("uuid <> '' AND first IS NOT NULL").select("uuid", "first")
        for row in firsts.where("uuid = ''").select("arrival").orderBy("arrival").collect():
            book_arrival(row["arrival"], known)

    def book_arrival(arrival: int, known: DataFrame) -> None:
        def table(name: str) -> DataFrame:
            return spark.read.parquet(path(name, arrival))

        stage = stage_for(table("documents")).restore(table)
        own = F.struct(F.lit(arrival).alias("arrival"), *ARRIVAL_ORDER)
        repeated = stage.verdicts.where("state = 'pending'").join(known, "uuid").where(F.col("first") != own)
        results = session.stage(B.booking_results(stage.verdicts, stage.totals, repeated), "vendor_results")
        others = B.without_id(results)
        if not others.isEmpty():
            results = B.with_ids(results, B.numbered_down(others, DOC_KEY, "invoice_id", -(arrival << ARRIVAL_ID_BITS)))
        uploads = spark.read.schema(UPLOADS_DDL).parquet(*[r["file"] for r in table("files").collect()])
        write_vendor_bills(stage, results, ledger_path, uploads, "stream_batch", str(arrival), "overwrite")

    _consume(upload_stream(spark, source, glob, max_files_per_trigger).writeStream.foreachBatch(receive), f"{checkpoint}/arrivals")
    written = B.read_ledger_table(spark, f"{ledger_path}/_arrivals", "vendor_verdicts")
    if written is not None:
        verdicts = spark.readStream.schema(written.schema).parquet(f"{ledger_path}/_arrivals/vendor_verdicts")
        _consume(first_bookable(verdicts).writeStream.outputMode("update").foreachBatch(book), f"{checkpoint}/bookings")


def _consume(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a stream over all that is there now."""
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def inbox_results(spark: SparkSession, ledger_path: str) -> DataFrame:
    """One row per imported document, from the written verdicts."""
    verdicts = spark.read.parquet(f"{ledger_path}/verdicts")
    return verdicts.select(*B.RESULT_COLUMNS[:6], "amount_total")


def import_inbox_stream(spark: SparkSession, folder: str, ledger_path: str | None = None,
                        checkpoint: str | None = None, acting_company_id: int = 1,
                        allowed_company_ids: Sequence[int] = (1, 2)) -> DataFrame:
    """Import uploads as a stream and return the per-document outcome.

    Without ``ledger_path`` a new folder below the checkpoint folder holds
    the ledger and the stream checkpoint.
    """
    path = ledger_path or session.work_dir(spark, "inbox_ledger")
    ckpt = checkpoint or f"{path}/_stream_checkpoint"
    run_inbox(spark, folder, path, ckpt, acting_company_id, allowed_company_ids)
    return inbox_results(spark, path)
