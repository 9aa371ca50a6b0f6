"""Booking validated documents into the ledger tables.

The ledger is a set of Parquet tables (invoices, invoice_lines,
invoice_taxes, attachments, verdicts, batch_summary), one partition per
import run or stream micro-batch.  Children are written before the invoice headers, so a reader that
reaches lines and taxes through the headers never sees a half-written batch.
Invoice ids are derived from the document key, or kept beside the ledger where
the key is too large for that, so a retried write produces the same ids, and
documents booked by an earlier run are recognised by their key and never booked
again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cfdiflow import session
from cfdiflow.functions.money import DEC2
from cfdiflow.functions.ranking import group_row_number
from cfdiflow.functions.text import is_blank, strip_slashes
from cfdiflow.operators.documents import DOC_KEY, LINE_KEY

# New invoice ids live above this base: base + upload_id × 2^20 + member
# position + 1.  Documents whose upload id or position is too large for that
# are numbered downwards from -1.  Ids of invoices booked elsewhere lie between.
ID_BASE = 1 << 62
MEMBER_BITS = 20
UPLOAD_BITS = 42

LEDGER_TABLES = ("invoice_lines", "invoice_taxes", "attachments", "invoices", "verdicts", "batch_summary")

RESULT_COLUMNS = [
    "upload_id", "member_name", "uuid", "state", "error_code", "invoice_id",
    "amount_untaxed", "amount_tax", "amount_total", "declared_total", "total_diff",
]


def new_invoice_id(upload_id: Column, member_index: Column) -> Column:
    """Invoice id that follows from a document's key; null if the key is too large."""
    upload, position = upload_id.cast("bigint"), member_index.cast("bigint") + F.lit(1)
    fits = upload.between(0, (1 << UPLOAD_BITS) - 1) & (position < 1 << MEMBER_BITS)
    return F.when(fits, F.lit(ID_BASE) + F.shiftleft(upload, MEMBER_BITS) + position)


def numbered_down(rows: DataFrame, keys: Sequence[str], name: str, start: int = 0) -> DataFrame:
    """``keys`` of the rows, which they identify, with the numbers from ``start`` - 1 downwards."""
    ranked = group_row_number(rows.select(*keys, F.lit(0).alias("_all")), ["_all"], keys, "_place")
    return ranked.select(*keys, (F.lit(start).cast("bigint") - F.col("_place")).alias(name))


def lowest_id(table: DataFrame | None, name: str) -> int:
    """Where :func:`numbered_down` goes on after the ids that ``table`` has."""
    return min(0, table.agg(F.min(name)).first()[0] or 0) if table is not None else 0


def without_id(results: DataFrame) -> DataFrame:
    """Keys of the booked documents whose invoice id doesn't follow from them."""
    return results.where("state = 'done' AND invoice_id IS NULL").select(*DOC_KEY)


def with_ids(results: DataFrame, ids: DataFrame) -> DataFrame:
    """``results``, with the invoice ids that booked documents lack taken from ``ids``."""
    other = ids.select(*DOC_KEY, F.col("invoice_id").alias("_other_id"))
    invoice_id = F.coalesce("invoice_id", F.when(F.col("state") == "done", F.col("_other_id")))
    return session.stage(results.join(other, DOC_KEY, "left").withColumn("invoice_id", invoice_id).select(results.columns),
                         "numbered_results")


def complete_ids(results: DataFrame, path: str) -> DataFrame:
    """Give every booked document in ``results`` an invoice id.

    Ids that don't follow from the document are kept in ``invoice_ids`` below
    ``path`` before the ledger is written, so a repeated run finds the same.
    """
    new = without_id(results)
    if new.isEmpty():
        return results
    kept = read_ledger_table(results.sparkSession, path, "invoice_ids")
    if kept is not None:
        new = new.join(kept, DOC_KEY, "left_anti")
    numbered_down(new, DOC_KEY, "invoice_id", lowest_id(kept, "invoice_id")).write.mode("append").parquet(f"{path}/invoice_ids")
    return with_ids(results, results.sparkSession.read.parquet(f"{path}/invoice_ids"))


def booking_order_duplicates(pending: DataFrame, order: Sequence[str]) -> DataFrame:
    """(doc key) of pending documents whose non-empty UUID was taken by an
    earlier pending document in booking ``order`` (case-sensitive)."""
    with_uuid = pending.where(~is_blank(F.col("uuid"))).select(*DOC_KEY, "uuid", *[c for c in order if c not in DOC_KEY])
    ranked = group_row_number(with_uuid, ["uuid"], order, "_booking_rank")
    return ranked.where(F.col("_booking_rank") > 1).select(*DOC_KEY).withColumn("_dup_in_run", F.lit(True))


def vendor_results(verdicts: DataFrame, totals: DataFrame, order: Sequence[str]) -> DataFrame:
    """Per-document outcome of a vendor import that books pending documents in
    ``order``; a later one with a UUID already taken in this run is refused."""
    return booking_results(verdicts, totals, booking_order_duplicates(verdicts.where(F.col("state") == "pending"), order))


def booking_results(verdicts: DataFrame, totals: DataFrame, repeated: DataFrame) -> DataFrame:
    """Per-document outcome of a vendor import.

    ``verdicts`` has the document key, member_index, uuid, state and
    error_code; ``totals`` the staged totals.  The pending documents in
    ``repeated`` (doc key) fail with DuplicateUUIDError.  The others are booked:
    they get state 'done', an invoice id if it follows from their key, and their
    amounts; skipped documents stay skipped.
    """
    dups = repeated.select(*DOC_KEY).withColumn("_dup_in_run", F.lit(True))
    amounts = totals.select(*DOC_KEY, "amount_untaxed", "amount_tax", "amount_total", "declared_total", "total_diff")
    base = verdicts.drop("amount_untaxed", "amount_tax", "amount_total", "declared_total", "total_diff")
    out = base.join(dups, DOC_KEY, "left").join(amounts, DOC_KEY, "left")
    dup = F.coalesce(F.col("_dup_in_run"), F.lit(False))
    booked = (F.col("state") == "pending") & ~dup
    state = F.when(dup, "error").when(booked, "done").otherwise(F.col("state"))
    code = F.when(dup, "DuplicateUUIDError").otherwise(F.col("error_code"))

    def amount(c: str) -> Column:
        return F.when(booked, F.col(c)).cast(DEC2).alias(c)
    return out.select(
        "upload_id", "member_name", "member_index", "batch_id", "uuid", state.alias("state"), code.alias("error_code"),
        F.when(booked, new_invoice_id(F.col("upload_id"), F.col("member_index"))).alias("invoice_id"),
        amount("amount_untaxed"), amount("amount_tax"), amount("amount_total"), amount("declared_total"),
        amount("total_diff"))


def attachment_name(journal: Column, ref: Column, version: Column) -> Column:
    """``{journal}-{ref}-MX-Invoice-{version}.xml`` with version dots as
    dashes and every '/' removed; nulls count as ''."""
    name = F.concat(F.coalesce(journal, F.lit("")), F.lit("-"), F.coalesce(ref, F.lit("")), F.lit("-MX-Invoice-"),
                    F.coalesce(F.replace(version, F.lit("."), F.lit("-")), F.lit("")), F.lit(".xml"))
    return strip_slashes(name)


def read_ledger_table(spark: SparkSession, path: str, table: str) -> DataFrame | None:
    """A written ledger table, or None when nothing was written yet."""
    try:
        return spark.read.parquet(f"{path}/{table}")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def ledger_uuid_view(initial: DataFrame, written: DataFrame | None) -> DataFrame:
    """(invoice_id, uuid, number): the initial ledger plus written invoices."""
    base = initial.select("invoice_id", "uuid", "number")
    if written is None:
        return base
    return base.unionByName(written.select("invoice_id", "uuid", "number"))


def write_ledger(tables: dict[str, DataFrame], path: str, partition: str = "run_id",
                 mode: str = "append") -> None:
    """Write the ledger tables, children first and invoice headers after them.

    Appending skips invoices that a table already has: a document's id stays the
    same, so neither a run that is repeated after it stopped between
    two tables nor a second run over the same documents books anything twice.

    With ``mode='overwrite'`` only the partitions present in the data are
    replaced (dynamic partition overwrite), so a retried micro-batch rewrites
    its own partition and nothing else.
    """
    for name in LEDGER_TABLES:
        df = tables.get(name)
        if df is None:
            continue
        if mode == "append" and "invoice_id" in df.columns and name != "verdicts":
            written = read_ledger_table(df.sparkSession, path, name)
            if written is not None:
                df = df.join(written.select("invoice_id").distinct(), "invoice_id", "left_anti").select(df.columns)
        writer = df.write.mode(mode)
        if partition in df.columns:
            writer = writer.partitionBy(partition)
        if mode == "overwrite":
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(f"{path}/{name}")
