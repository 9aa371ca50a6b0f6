"""Import vendor bills after repairing what blocks them.

The preview tells which bills can't be booked.  Missing vendors are created
from the bills themselves, inactive currencies activated and reviewers' line
edits applied; then all bills are validated anew and booked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cfdiflow import session
from cfdiflow.functions.text import is_blank
from cfdiflow.operators import booking as B
from cfdiflow.operators.corrections import revalidate
from cfdiflow.operators.documents import DOC_KEY, valid_documents
from cfdiflow.operators.maintenance import currencies_needed
from cfdiflow.plans.imports import run_vendor_import
from cfdiflow.plans.vendor import VendorStage, corrected_lines


def missing_vendors(verdicts: DataFrame, company_id: int, start: int = 0) -> DataFrame:
    """One new partner row per issuer RFC that blocks bills for want of a vendor.

    Its id follows from the first such document, as invoice ids do, so it is
    unlike the ids of stored partners and the same whenever it is computed.
    Where no document gives an id, vendors are numbered downwards from ``start`` - 1.
    """
    blocked = verdicts.where((F.col("error_code") == "MissingPartnerError") & ~is_blank(F.col("issuer_rfc")))
    document_id = B.new_invoice_id(F.col("upload_id"), F.col("member_index"))
    vendors = blocked.groupBy(F.col("issuer_rfc").alias("vat")).agg(
        F.min(document_id).alias("partner_id"), F.min("issuer_name").alias("name"))
    others = B.numbered_down(vendors.where("partner_id IS NULL"), ["vat"], "_other_id", start)
    return vendors.join(others, "vat", "left").select(
        F.coalesce("partner_id", "_other_id").alias("partner_id"),
        F.lit(company_id).cast("bigint").alias("company_id"), F.lit("contact").alias("address_type"),
        F.coalesce("name", "vat").alias("name"), "vat", F.lit(True).alias("is_company"),
        F.lit(False).alias("is_trade"), F.lit(True).alias("active"))


def _added(rows: DataFrame, path: str, table: str, key: str) -> DataFrame:
    """Append the rows whose ``key`` the written table lacks; returns all of it."""
    written = B.read_ledger_table(rows.sparkSession, path, table)
    if written is not None:
        rows = rows.join(written.select(key), key, "left_anti").select(rows.columns)
    rows.write.mode("append").parquet(f"{path}/{table}")
    return rows.sparkSession.read.parquet(f"{path}/{table}")


def repair(stage: VendorStage, created: DataFrame, activated: DataFrame) -> None:
    """Let ``stage`` see the ``created`` partners, the ``activated`` currencies
    (currency_id) and the reviewers' line edits."""
    t = stage.t
    t.partners = t.partners.unionByName(created, allowMissingColumns=True)
    t.currencies = t.currencies.join(activated.select("currency_id", F.lit(True).alias("_now")), "currency_id", "left") \
        .withColumn("active", F.col("active") | F.col("_now").isNotNull()).drop("_now")
    stage.edit_lines(corrected_lines(stage))


def affected_documents(verdicts: DataFrame, vendors: DataFrame, currencies: DataFrame, edits: DataFrame) -> DataFrame:
    """Keys of the documents whose verdict new ``vendors`` (vat), changed
    ``currencies`` (code) or ``edits`` (doc key) can alter."""
    of_vendor = verdicts.join(vendors.select(F.col("vat").alias("issuer_rfc")), "issuer_rfc", "left_semi")
    of_currency = verdicts.join(currencies.select(F.col("code").alias("currency_code")), "currency_code", "left_semi")
    edited = verdicts.join(edits, DOC_KEY, "left_semi")
    return of_vendor.select(*DOC_KEY).union(of_currency.select(*DOC_KEY)).union(edited.select(*DOC_KEY)).distinct()


def revalidate_staged(spark: SparkSession, folder: str, acting_company_id: int = 1,
                      allowed_company_ids: Sequence[int] = (1, 2)) -> DataFrame:
    """What the repairs of :func:`repair_and_import_bills` change for staged bills.

    Only documents that a new vendor, an activated currency or a reviewer's edit
    can affect are matched and validated again; the others keep their verdict.
    Returns every document's state and error now and before, and whether an
    error was ``cleared``.  Nothing is booked or written to the master data.
    """
    preview = VendorStage(spark, folder, acting_company_id, allowed_company_ids)
    before = session.stage(preview.verdicts.select(
        *DOC_KEY, "member_index", "state", "error_code", "issuer_rfc", "issuer_name", "currency_code"), "preview_verdicts")
    created = session.stage(missing_vendors(before, acting_company_id), "created_partners")
    report, _ = currencies_needed(valid_documents(preview.docs), preview.t.currencies)
    activated = session.stage(report.where("action = 'activated'").select("currency_id", "code"), "activated_currencies")
    edits = preview.t.preview_corrections.where("line_no IS NOT NULL").select(*DOC_KEY)
    affected = session.stage(affected_documents(before, created, activated, edits), "affected_documents")
    again = VendorStage(spark, folder, acting_company_id, allowed_company_ids, docs=preview.docs.join(affected, DOC_KEY, "left_semi"))
    repair(again, created, activated)
    unchanged = before.join(affected, DOC_KEY, "left_anti")
    return revalidate(before, again.verdicts.select(*DOC_KEY, "state", "error_code").unionByName(
        unchanged.select(*DOC_KEY, "state", "error_code")))


def repair_and_import_bills(spark: SparkSession, folder: str, ledger_path: str | None = None,
                            acting_company_id: int = 1, allowed_company_ids: Sequence[int] = (1, 2)) -> DataFrame:
    """Book all vendor bills that can be booked once their master data is repaired.

    Below ``ledger_path`` (a new folder below the checkpoint folder when not
    given) go the ledger tables, ``created_partners`` and
    ``activated_currencies``.  Returns one row per document; ``repaired``
    marks booked ones that the preview would have refused.  Running again over
    the same uploads and ledger books and creates nothing more.
    """
    path = ledger_path or session.work_dir(spark, "repaired_ledger")
    preview = VendorStage(spark, folder, acting_company_id, allowed_company_ids)
    verdicts = session.stage(preview.verdicts.select(
        *DOC_KEY, "member_index", "state", "error_code", "issuer_rfc", "issuer_name"), "preview_verdicts")
    start = B.lowest_id(B.read_ledger_table(spark, path, "created_partners"), "partner_id")
    created = _added(missing_vendors(verdicts, acting_company_id, start), path, "created_partners", "vat")
    report, _ = currencies_needed(valid_documents(preview.docs), preview.t.currencies)
    activated = _added(report.where("action = 'activated'").select("currency_id", "code"),
                       path, "activated_currencies", "currency_id")

    results = run_vendor_import(spark, folder, path, acting_company_id=acting_company_id,
                                allowed_company_ids=allowed_company_ids,
                                prepare=lambda stage: repair(stage, created, activated))
    vendors = spark.read.parquet(f"{path}/invoices").select(*DOC_KEY, "partner_id")
    before = verdicts.select(*DOC_KEY, F.col("state").alias("_before"))
    return results.join(vendors, DOC_KEY, "left").join(before, DOC_KEY, "left").select(
        *DOC_KEY, "state", "error_code", "invoice_id", "partner_id",
        ((F.col("state") == "done") & (F.col("_before") != "pending")).alias("repaired"),
        "amount_untaxed", "amount_tax", "amount_total")
