from pyspark.sql import functions as F

from cfdiflow.plans import repairs, vendor

KEY = ["upload_id", "member_name"]
from cfdiflow.operators.documents import valid_documents
from cfdiflow.operators.maintenance import currencies_needed
from cfdiflow.plans.vendor import VendorStage


def test_repaired_bills_are_booked_once(spark, data_dir, tmp_path):
    folder, ledger = f"{data_dir}/sf0.001", str(tmp_path / "ledger")
    rows = {(r["upload_id"], r["member_name"]): r for r in repairs.repair_and_import_bills(spark, folder, ledger).collect()}
    preview = {(r["upload_id"], r["member_name"]): r for r in vendor.validate_vendor_documents(spark, folder).collect()}
    totals = {(r["upload_id"], r["member_name"]): r for r in vendor.apply_corrections(spark, folder).collect()}
    assert rows.keys() == preview.keys()
    known = {r[0] for r in spark.read.parquet(f"{folder}/partners.parquet").select("partner_id").collect()}
    created = {r["partner_id"]: r["vat"] for r in spark.read.parquet(f"{ledger}/created_partners").collect()}
    assert created and not known & created.keys() and len(set(created.values())) == len(created)
    for key, row in rows.items():
        assert row["error_code"] not in ("MissingPartnerError",), key
        if row["state"] == "done":
            assert row["repaired"] == (preview[key]["state"] != "pending")
            assert row["partner_id"] in known | created.keys()
            assert [row[c] for c in ("amount_untaxed", "amount_tax", "amount_total")] == \
                [totals[key][c] for c in ("amount_untaxed", "amount_tax", "amount_total")]
        else:
            assert not row["repaired"] and row["invoice_id"] is row["partner_id"] is row["amount_total"] is None
    assert any(r["repaired"] for r in rows.values())

    again = repairs.repair_and_import_bills(spark, folder, ledger)
    booked = {k: r["invoice_id"] for k, r in rows.items() if r["state"] == "done"}
    assert {(r["upload_id"], r["member_name"]): r["invoice_id"] for r in again.where("state = 'done'").collect()} == booked
    for table in ("invoices", "attachments"):
        written = spark.read.parquet(f"{ledger}/{table}").agg(F.count("*"), F.countDistinct("invoice_id")).first()
        assert tuple(written) == (len(booked),) * 2
    assert spark.read.parquet(f"{ledger}/created_partners").count() == len(created)


def test_revalidation_checks_what_changed_and_shows_cleared_errors(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {(r["upload_id"], r["member_name"]): r for r in repairs.revalidate_staged(spark, folder).collect()}
    stage = VendorStage(spark, folder)
    before = {(r["upload_id"], r["member_name"]): (r["state"], r["error_code"]) for r in stage.verdicts.collect()}
    created = repairs.missing_vendors(stage.verdicts, 1)
    report, _ = currencies_needed(valid_documents(stage.docs), stage.t.currencies)
    # All documents checked anew, not only the affected ones.
    whole = VendorStage(spark, folder)
    repairs.repair(whole, created, report.where("action = 'activated'"))
    after = {(r["upload_id"], r["member_name"]): (r["state"], r["error_code"]) for r in whole.verdicts.collect()}
    assert {k: (r["state"], r["error_code"]) for k, r in got.items()} == after
    assert {k: (r["previous_state"], r["previous_error"]) for k, r in got.items()} == before
    cleared = {k for k, r in got.items() if r["cleared"]}
    assert cleared == {k for k in before if before[k][0] == "error" and after[k][0] != "error"} and cleared
    assert {before[k][1] for k in cleared} >= {"MissingPartnerError"}
