"""End-to-end imports: vendor bills and issued invoices into the ledger."""

from __future__ import annotations

import uuid as _uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cfdiflow import session
from cfdiflow.functions.joins import bounded_broadcast
from cfdiflow.functions.money import DEC2
from cfdiflow.operators import accounts as A
from cfdiflow.operators import booking as B
from cfdiflow.operators import matching as M
from cfdiflow.operators import validation as V
from cfdiflow.operators.documents import DOC_KEY, LINE_KEY
from cfdiflow.plans.common import Inputs
from cfdiflow.plans.customer import CustomerStage
from cfdiflow.plans.vendor import VendorStage
from cfdiflow.sources.uploads import document_files

VENDOR_JOURNAL = "BILL"
CUSTOMER_JOURNAL = "INV"


def vendor_invoice_headers(stage: VendorStage, open_invoices: bool = False,
                           journal: str = VENDOR_JOURNAL) -> DataFrame:
    """Ledger invoice headers of every pending vendor document."""
    t = stage.t
    pending = stage.verdicts.where(F.col("state") == "pending")
    refunds = M.link_refunds(pending.select(*DOC_KEY, "type", "related_uuid"), stage.refund_ledger) \
        .select(*DOC_KEY, "refund_of", "origin")
    shipping = M.resolve_delivery_address(t.partners).withColumnRenamed("partner_id", "_ship_pid")
    payable = t.partners.select(F.col("partner_id").alias("_pay_pid"), F.col("payable_account_id").alias("account_id"),
                                F.col("position_id"))
    out = pending.join(refunds, DOC_KEY, "left") \
        .join(shipping, F.col("partner_id") == F.col("_ship_pid"), "left") \
        .join(payable, F.col("partner_id") == F.col("_pay_pid"), "left") \
        .join(stage.totals.select(*DOC_KEY, "amount_untaxed", "amount_tax", "amount_total", "total_diff"),
              DOC_KEY, "left") \
        .join(stage.docs.select(*DOC_KEY, "version", "term_name", "payment_method", "payment_policy"), DOC_KEY, "left")
    return out.select(
        *DOC_KEY, "member_index", "batch_id", "received_at", "type",
        F.lit("open" if open_invoices else "draft").alias("state"),
        F.col("name").alias("reference"), F.lit(journal).alias("journal_code"),
        "company_id", "partner_id", "shipping_id", "account_id", "position_id", "currency_id", "currency_code",
        "exchange_rate", F.col("issued_at").cast("date").alias("invoice_date"), "uuid", "refund_of", "origin",
        "issuer_rfc", "receiver_rfc", "usage", "version", "term_name", "payment_method", "payment_policy",
        "amount_untaxed", "amount_tax", "amount_total",
        F.col("declared_total").cast(DEC2).alias("declared_total"), "total_diff")


def build_vendor_invoices(spark: SparkSession, folder: str, acting_company_id: int = 1,
                          open_invoices: bool = False) -> DataFrame:
    """Validated (pending) vendor documents shaped into ledger headers."""
    stage = VendorStage(spark, folder, acting_company_id)
    return vendor_invoice_headers(stage, open_invoices).select(
        *DOC_KEY, "type", "state", "reference", "company_id", "partner_id", "shipping_id", "account_id",
        "currency_id", "exchange_rate", "invoice_date", "uuid", "refund_of", "origin", "amount_total")


def _vendor_lines(stage: VendorStage, booked: DataFrame, invoices: DataFrame) -> DataFrame:
    """Ledger lines of booked vendor documents, from the staged line facts."""
    t = stage.t
    uom = t.products.select(F.col("product_id").alias("_uom_pid"), F.col("uom_id"))
    lines = stage.line_facts.join(booked.select(*DOC_KEY, "invoice_id", "batch_id"), DOC_KEY, "inner") \
        .join(uom, F.col("product_id") == F.col("_uom_pid"), "left").drop("_uom_pid") \
        .join(invoices.select("invoice_id", "position_id"), "invoice_id", "left")
    lines = A.map_default_accounts(lines, t.master_records, stage.default_account_id)
    if "analytic_id" not in lines.columns:  # set only by preview edits
        lines = lines.withColumn("analytic_id", F.lit(None).cast("bigint"))
    lines = A.assign_analytic_accounts(lines, invoices, t.products, t.analytic_defaults)
    return lines.select(
        "batch_id", "invoice_id", "line_no", "upload_id", "member_name", "product_id", "product_code", "sat_code",
        "description", "uom_id", "quantity", "price_unit", "discount", "net_price", "subtotal", "total",
        "tax_ids", "account_id", "analytic_id", F.lit(None).cast("string").alias("client_item"),
        F.lit(None).cast("string").alias("client_item_backup"))


def attachments(invoices: DataFrame, uploads: DataFrame) -> DataFrame:
    """The original XML of each booked document, named as its invoice says.

    The bytes are read from ``uploads`` only now; staged documents don't hold them.
    """
    named = invoices.select(*DOC_KEY, "batch_id", "invoice_id", F.col("xml_name").alias("name"))
    return document_files(uploads, invoices).join(bounded_broadcast(named), DOC_KEY).select(
        *DOC_KEY, "batch_id", "invoice_id", "name", "content")


def write_vendor_bills(stage: VendorStage, results: DataFrame, ledger_path: str, uploads: DataFrame,
                       partition: str, tag: str, mode: str, open_invoices: bool = False) -> None:
    """Write the ledger tables of the documents that ``results`` books, all rows
    to one ``partition`` named ``tag``."""
    booked = results.where(F.col("state") == "done")
    headers = vendor_invoice_headers(stage, open_invoices).drop("amount_untaxed", "amount_tax", "amount_total",
                                                                 "declared_total", "total_diff")
    invoices = headers.join(booked.select(*DOC_KEY, "invoice_id", "amount_untaxed", "amount_tax", "amount_total",
                                          "declared_total", "total_diff"), DOC_KEY, "inner")
    invoices = invoices.withColumn("number", F.lit(None).cast("string")) \
        .withColumn("pac_status", F.when(F.col("uuid").isNotNull(), "signed").otherwise("to_sign")) \
        .withColumn("sat_status", F.when(F.col("uuid").isNotNull(), "valid").otherwise("none")) \
        .withColumn("xml_name", B.attachment_name(F.col("journal_code"), F.col("reference"), F.col("version"))) \
        .withColumn("amount_total_signed", F.col("amount_total"))
    invoices = session.stage(invoices, "vendor_invoices")
    summary = results.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("files"), F.count_if(F.col("state") == "error").alias("errors"),
        F.count_if(F.col("state").isin("done", "skipped")).alias("valid")) \
        .withColumn("can_import", F.col("valid") > 0)
    tables = {"invoice_lines": _vendor_lines(stage, booked, invoices),
              "invoice_taxes": stage.tax_lines.join(booked.select(*DOC_KEY, "invoice_id", "batch_id"), DOC_KEY, "inner"),
              "attachments": attachments(invoices, uploads), "invoices": invoices,
              "verdicts": V.describe_errors(results), "batch_summary": summary}
    B.write_ledger({k: v.withColumn(partition, F.lit(tag)) for k, v in tables.items()}, ledger_path, partition, mode)


def run_vendor_import(spark: SparkSession, folder: str, ledger_path: str,
                      order: Sequence[str] = ("upload_id", "member_name"), acting_company_id: int = 1,
                      allowed_company_ids: Sequence[int] = (1, 2), open_invoices: bool = False,
                      default_account_id: int = 6000, prepare: Callable[[VendorStage], None] | None = None) -> DataFrame:
    """Import vendor documents into the ledger at ``ledger_path``.

    The duplicate check sees the stored ledger plus every invoice written
    under ``ledger_path``.  Documents already booked there keep their
    earlier outcome and are not booked again.  Returns one row per document.

    Every table is partitioned by import run (``run_id``), one directory per
    run, so a run writes one file per task and table however many upload
    batches it holds.  ``prepare`` may change the staged documents' master data
    and lines before they are validated.
    """
    inputs = Inputs(spark, folder)
    docs = inputs.docs()
    written = B.read_ledger_table(spark, ledger_path, "invoices")
    ledger = B.ledger_uuid_view(inputs.t.ledger_invoices, written)
    fresh_docs, prior, earlier = docs, None, None
    if written is not None:
        # Only invoices of these documents matter; narrowing the written
        # ledger to their keys first (the keys broadcast when proven small)
        # keeps each run from shuffling the whole ledger.
        done = written.join(bounded_broadcast(docs.select(*DOC_KEY)), DOC_KEY, "left_semi").select(
            *DOC_KEY, F.col("invoice_id").alias("_prior_id"), "amount_untaxed", "amount_tax",
            "amount_total", "declared_total", "total_diff")
        fresh_docs = docs.join(done.select(*DOC_KEY), DOC_KEY, "left_anti")
        prior = docs.join(done, DOC_KEY, "inner").select(
            *DOC_KEY, "member_index", "batch_id", "uuid", F.lit("done").alias("state"),
            F.lit(None).cast("string").alias("error_code"), F.col("_prior_id").alias("invoice_id"),
            "amount_untaxed", "amount_tax", "amount_total", "declared_total", "total_diff")
        # Credit notes may also refer to invoices of earlier uploads, but not
        # of these: a repeated run would book credit notes that the first one
        # refused.
        earlier = written.join(bounded_broadcast(docs.select(*DOC_KEY)), DOC_KEY, "left_anti")
    refund_ledger = B.ledger_uuid_view(inputs.t.ledger_invoices, earlier)
    stage = VendorStage(spark, folder, acting_company_id, allowed_company_ids, docs=fresh_docs, ledger=ledger,
                        refund_ledger=refund_ledger)
    stage.default_account_id = default_account_id
    if prepare is not None:
        prepare(stage)
    stage.materialize(session.stage)
    results = session.stage(B.vendor_results(stage.verdicts, stage.totals, list(order)), "vendor_results")
    results = B.complete_ids(results, ledger_path)
    write_vendor_bills(stage, results, ledger_path, inputs.t.cfdi_uploads, "run_id", _uuid.uuid4().hex[:12], "append", open_invoices)
    out = results.select(*B.RESULT_COLUMNS)
    if prior is not None:
        out = out.unionByName(prior.select(*B.RESULT_COLUMNS))
    return out


def import_vendor_bills(spark: SparkSession, folder: str, ledger_path: str | None = None,
                        acting_company_id: int = 1, allowed_company_ids: Sequence[int] = (1, 2)) -> DataFrame:
    """Import every uploaded vendor bill end to end and book the valid ones.

    Writes the ledger tables below ``ledger_path`` (a new folder below the
    checkpoint folder when not given); running again over the same uploads
    and ledger books nothing more.
    """
    path = ledger_path or session.work_dir(spark, "vendor_ledger")
    return run_vendor_import(spark, folder, path, acting_company_id=acting_company_id,
                             allowed_company_ids=allowed_company_ids)


def post_vendor_bills(spark: SparkSession, folder: str, ledger_path: str | None = None,
                      acting_company_id: int = 1, allowed_company_ids: Sequence[int] = (1, 2)) -> DataFrame:
    """Import every uploaded vendor bill and post what the ledger has booked as
    balanced journal entries.

    The entries are added to ``journal_entries`` below ``ledger_path`` (a new
    folder below the checkpoint folder when not given), for bills that have none
    there yet: neither a repeated nor an interrupted run posts anything twice.
    Returns all entries of that table.
    """
    path = ledger_path or session.work_dir(spark, "vendor_ledger")
    import_vendor_bills(spark, folder, path, acting_company_id, allowed_company_ids)
    # With declared columns, a table that got no rows yet reads as empty.
    invoices = spark.read.schema("invoice_id bigint, upload_id bigint, member_name string, type string, account_id bigint, "
                                 "invoice_date date, currency_code string").parquet(f"{path}/invoices")
    posted = B.read_ledger_table(spark, path, "journal_entries")
    if posted is not None:
        invoices = invoices.join(posted.where("kind = 'payable'").select("invoice_id"), "invoice_id", "left_anti")
    lines, taxes = (spark.read.schema(f"invoice_id bigint, account_id bigint, {amount}").parquet(f"{path}/{name}")
                    .join(invoices.select("invoice_id"), "invoice_id", "left_semi")
                    for name, amount in (("invoice_lines", "subtotal decimal(18,2)"), ("invoice_taxes", "amount decimal(18,6)")))
    A.journal_entries(invoices, lines, taxes).write.mode("append").parquet(f"{path}/journal_entries")
    return spark.read.parquet(f"{path}/journal_entries").drop("invoice_id")


def import_customer_invoices(spark: SparkSession, folder: str, ledger_path: str | None = None,
                             acting_company_id: int = 1, journal: str = CUSTOMER_JOURNAL,
                             default_account_id: int = 6000) -> DataFrame:
    """Import invoices our companies issued and book the fully valid ones.

    Valid documents become open invoices numbered 'F-/' + folio, with lines,
    tax lines and the original XML as attachment; every document's verdict
    is written too.  Returns one row per readable document.
    """
    path = ledger_path or session.work_dir(spark, "customer_ledger")
    s = CustomerStage(spark, folder, acting_company_id)
    docs = s.docs.where(~F.col("parse_error"))
    from cfdiflow.operators.pricing import ledger_totals
    header_tax = s.headers.select(*DOC_KEY, F.col("declared_tax").alias("header_tax"))
    totals = ledger_totals(s.headers, s.priced_lines, header_tax, fallback="transfer_taxes")
    results = s.verdicts.where(~F.col("parse_error")).join(totals, DOC_KEY, "left")
    valid = F.col("state") == "valid"

    def amount(c: str):
        return F.when(valid, F.col(c)).cast(DEC2).alias(c)
    results = results.select(
        *DOC_KEY, "member_index", "batch_id", "uuid", "number", F.when(valid, "done").otherwise("error").alias("state"),
        "error_code", F.when(valid, B.new_invoice_id(F.col("upload_id"), F.col("member_index"))).alias("invoice_id"),
        amount("amount_untaxed"), amount("amount_tax"), amount("amount_total"), amount("amount_total_signed"),
        amount("total_diff"), "company_id", "partner_id")
    results = B.complete_ids(session.stage(results, "customer_results"), path)
    booked = results.where(F.col("state") == "done")
    meta = docs.select(*DOC_KEY, "version", "issued_at", "currency_code", "exchange_rate_text", "usage",
                       "issuer_rfc", "receiver_rfc", "payment_method", "payment_policy")
    receivable = s.t.partners.select(F.col("partner_id").alias("_rp"), F.col("receivable_account_id").alias("account_id"))
    invoices = booked.join(meta, DOC_KEY, "left") \
        .join(receivable, F.col("partner_id") == F.col("_rp"), "left").select(
            *DOC_KEY, "batch_id", "invoice_id", "company_id", "partner_id", F.lit("out_invoice").alias("type"),
            F.lit("open").alias("state"), "number", F.lit(journal).alias("journal_code"),
            F.col("issued_at").cast("date").alias("invoice_date"), "currency_code", "account_id", "usage", "uuid",
            "issuer_rfc", "receiver_rfc", "payment_method", "payment_policy",
            B.attachment_name(F.lit(journal), F.col("number"), F.col("version")).alias("xml_name"),
            "amount_untaxed", "amount_tax", "amount_total", "amount_total_signed", "total_diff")
    accounts = A.assign_ledger_accounts(s.matched_lines, s.t.products, "customer", default_account_id)
    ids = s.lines.select(*LINE_KEY, F.expr("""CASE WHEN product_code IS NULL THEN NULL
        WHEN size(split(product_code, '\\\\{=\\\\}', -1)) = 2 THEN split(product_code, '\\\\{=\\\\}', -1)[1]
        ELSE split(product_code, '\\\\{=\\\\}', -1)[0] END""").alias("client_item"))
    tax_ids = s.line_taxes.where(F.col("matched")).groupBy(*LINE_KEY).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("tax_no", "tax_id"))), lambda x: x["tax_id"]).alias("tax_ids"))
    lines = accounts.join(booked.select(*DOC_KEY, "invoice_id", "batch_id"), DOC_KEY, "inner") \
        .join(s.priced_lines.select(*LINE_KEY, "subtotal", "total"), LINE_KEY, "left") \
        .join(ids, LINE_KEY, "left").join(tax_ids, LINE_KEY, "left").select(
            "batch_id", "invoice_id", "line_no", *DOC_KEY, "product_id", "product_code", "description",
            "quantity", "price_unit", F.lit(0).cast("decimal(18,6)").alias("discount"), "subtotal", "total",
            F.coalesce(F.col("tax_ids"), F.array().cast("array<bigint>")).alias("tax_ids"), "account_id",
            "client_item", F.lit(None).cast("string").alias("client_item_backup"))
    from cfdiflow.operators.pricing import customer_tax_lines
    taxes = customer_tax_lines(s.line_taxes, s.headers).join(
        booked.select(*DOC_KEY, "invoice_id", "batch_id"), DOC_KEY, "inner")
    run_id = _uuid.uuid4().hex[:12]
    tables = {"invoice_lines": lines, "invoice_taxes": taxes, "attachments": attachments(invoices, s.t.cfdi_uploads),
              "invoices": invoices, "verdicts": V.describe_errors(results)}
    B.write_ledger({k: v.withColumn("run_id", F.lit(run_id)) for k, v in tables.items()}, path, "run_id")
    return results.select(*DOC_KEY, "uuid", "number", "state", "error_code", "invoice_id", "amount_untaxed",
                          "amount_tax", "amount_total", "amount_total_signed", "total_diff")
