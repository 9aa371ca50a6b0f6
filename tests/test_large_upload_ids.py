"""Upload ids of any size: documents get unique invoice ids and the same outcome."""
import os

import pytest
from pyspark.sql import functions as F

from cfdiflow.operators import booking as B
from cfdiflow.plans import imports, repairs
from cfdiflow.streaming import inbox

# Added to every second upload id; no invoice id can be computed from such a sum.
SHIFT = 5 * 10 ** 12


def shifted(table):
    return table.withColumn("upload_id", F.when(F.col("upload_id") % 2 == 0, F.col("upload_id") + SHIFT).otherwise(F.col("upload_id")))


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    """The sample folder, and a copy in which every second upload has a large id."""
    sample, large = f"{data_dir}/sf0.001", tmp_path_factory.mktemp("large_ids")
    for name in os.listdir(sample):
        if name in ("cfdi_uploads.parquet", "preview_corrections.parquet"):
            shifted(spark.read.parquet(f"{sample}/{name}")).write.parquet(str(large / name))
        else:
            os.symlink(f"{sample}/{name}", large / name)
    return sample, str(large)


def outcome(rows, ids=("invoice_id", "partner_id")):
    """Rows by document, without the ids that a run gives."""
    return {(r["upload_id"] % SHIFT, r["member_name"]): [v for k, v in r.asDict().items() if k not in ("upload_id", *ids)] for r in rows}


def check_booked_once(spark, folder, ledger, rows, again):
    """Ids are unique and new, and a second run keeps them."""
    booked = {(r["upload_id"], r["member_name"]): r["invoice_id"] for r in rows if r["state"] == "done"}
    stored = {r[0] for r in spark.read.parquet(f"{folder}/ledger_invoices.parquet").select("invoice_id").collect()}
    assert max(booked)[0] > SHIFT and None not in booked.values()
    assert len(set(booked.values()) - stored) == len(booked)
    assert {(r["upload_id"], r["member_name"]): r["invoice_id"] for r in again if r["state"] == "done"} == booked
    for table in ("invoices", "attachments"):
        assert sorted(r[0] for r in spark.read.parquet(f"{ledger}/{table}").select("invoice_id").collect()) == sorted(booked.values())


@pytest.mark.parametrize("job", [repairs.repair_and_import_bills, imports.import_customer_invoices, imports.import_vendor_bills])
def test_imports_book_uploads_with_large_ids(spark, folders, tmp_path, job):
    sample, large = folders
    ledger = str(tmp_path / "ledger")
    rows = job(spark, large, ledger).collect()
    assert outcome(rows) == outcome(job(spark, sample).collect())
    check_booked_once(spark, large, ledger, rows, job(spark, large, ledger).collect())


def test_stream_books_uploads_with_large_ids(spark, folders, tmp_path):
    sample, large = folders
    ledger = str(tmp_path / "ledger")
    rows = inbox.import_inbox_stream(spark, large, ledger).collect()
    assert outcome(rows) == outcome(inbox.import_inbox_stream(spark, sample).collect())
    check_booked_once(spark, large, ledger, rows, inbox.import_inbox_stream(spark, large, ledger).collect())


def test_bills_with_large_upload_ids_are_posted_once(spark, folders, tmp_path):
    def entries(rows):
        return sorted((r["upload_id"] % SHIFT, r["member_name"], r["kind"], r["account_id"] or 0, r["debit"], r["credit"]) for r in rows)

    sample, large = folders
    ledger = str(tmp_path / "ledger")
    posted = entries(imports.post_vendor_bills(spark, large, ledger).collect())
    assert posted == entries(imports.post_vendor_bills(spark, sample).collect())
    assert posted == entries(imports.post_vendor_bills(spark, large, ledger).collect())


def test_bills_with_large_upload_ids_are_validated_anew(spark, folders):
    sample, large = folders
    assert outcome(repairs.revalidate_staged(spark, large).collect()) == outcome(repairs.revalidate_staged(spark, sample).collect())


def test_vendors_known_by_large_upload_ids_only_get_ids_of_their_own(spark):
    rows = [(SHIFT + i, -1, "MissingPartnerError", f"RFC{i % 3}", "made up") for i in range(9)] + [(5, -1, "MissingPartnerError", "RFC0", "made up")]
    verdicts = spark.createDataFrame(rows, "upload_id bigint, member_index int, error_code string, issuer_rfc string, issuer_name string")
    ids = {r["vat"]: r["partner_id"] for r in repairs.missing_vendors(verdicts, 1, start=-7).collect()}
    assert ids == {"RFC0": (1 << 62) + (5 << 20), "RFC1": -8, "RFC2": -9}


def test_very_many_documents_are_numbered_without_gaps(spark):
    docs = spark.range(150_000).select((F.col("id") * SHIFT).alias("upload_id"), F.lit("a.xml").alias("member_name"))
    found = B.numbered_down(docs, ["upload_id", "member_name"], "invoice_id", -5)
    assert tuple(found.agg(F.count("*"), F.countDistinct("invoice_id"), F.max("invoice_id"), F.min("invoice_id")).first()) == (
        150_000, 150_000, -6, -150_005)
