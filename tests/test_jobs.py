"""Every job over the small table copy with nulls, repeated rows and keys:
it runs, and its key columns identify its rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cfdiflow.plans import imports, ledger

DOC = ["upload_id", "member_name"]
LINE = DOC + ["line_no"]
INV_LINE = ["invoice_id", "line_no"]


def test_rerun_books_nothing_more(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    path = str(tmp_path / "ledger")
    first = imports.import_vendor_bills(spark, folder, path).cache()
    booked = first.where(F.col("state") == "done").count()
    assert booked > 0
    invoices_after_first = spark.read.parquet(f"{path}/invoices").count()
    assert invoices_after_first == booked
    second = imports.import_vendor_bills(spark, folder, path)
    assert spark.read.parquet(f"{path}/invoices").count() == invoices_after_first
    again = {(r["upload_id"], r["member_name"]): r["invoice_id"] for r in second.where("state = 'done'").collect()}
    before = {(r["upload_id"], r["member_name"]): r["invoice_id"] for r in first.where("state = 'done'").collect()}
    assert again == before
    ids = [r["invoice_id"] for r in spark.read.parquet(f"{path}/invoices").select("invoice_id").collect()]
    ledger_ids = {r[0] for r in spark.read.parquet(f"{folder}/ledger_invoices.parquet").select("invoice_id").collect()}
    assert len(ids) == len(set(ids)) and not set(ids) & ledger_ids
