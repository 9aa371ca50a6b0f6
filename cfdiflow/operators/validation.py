"""Verdicts for staged documents, UUID deduplication and batch counts.

A verdict is the first failing check in a fixed order, written as one
ordered ``when`` chain over per-document facts that are joined in first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cfdiflow.functions.joins import bounded_broadcast
from cfdiflow.functions.ranking import group_row_number
from cfdiflow.functions.text import is_blank
from cfdiflow.operators.documents import DOC_KEY
from cfdiflow.operators.matching import (company_by_own_partner, partner_by_vat,
                                         resolve_currency)

# Error codes and their descriptions, in check order for each path.
ERROR_DESCRIPTIONS = {
    "ParseError": "The file is not a readable invoice XML.",
    "InvoiceNotProcessableError": "Payment documents are not imported.",
    "MissingRelatedUUIDError": "The related invoice of this credit note is not booked.",
    "DuplicateUUIDError": "An invoice with this fiscal UUID is already booked.",
    "MissingCompanyError": "No company has the receiver's RFC.",
    "InvalidCompanyError": "The company is not one the user may import into.",
    "MissingPartnerError": "No vendor has the issuer's RFC.",
    "InvalidCurrencyError": "The currency is unknown or inactive.",
    "InvalidProductLinesError": "A line has no matching product.",
    "MissingTaxError": "A transferred tax matches no configured tax.",
    "MissingRetentionError": "A withheld tax matches no configured tax.",
    "MissingAccountError": "A product has no income account.",
}


def first_failure(checks: Sequence[tuple[Column, str]]) -> Column:
    """The code of the first true check, else null."""
    out = F.lit(None).cast("string")
    for cond, code in reversed(checks):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(code)).otherwise(out)
    return out


def ledger_uuids(ledger: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Distinct non-null UUIDs already booked; with ``among`` (a ``uuid``
    column), only those that appear in it.

    Restricting first keeps the work proportional to the documents at hand
    rather than to the whole ledger: the ledger is semi-joined to their UUIDs
    (broadcast when their count is proven small, as for a stream's
    micro-batch, so the ledger is scanned but not shuffled), and only the
    matches are deduplicated.
    """
    booked = ledger.where(F.col("uuid").isNotNull()).select("uuid")
    if among is not None:
        wanted = among.where(F.col("uuid").isNotNull()).select("uuid")
        booked = booked.join(bounded_broadcast(wanted), "uuid", "left_semi")
    return booked.distinct()


def deduplicate_uuids(stamps: DataFrame, ledger: DataFrame) -> DataFrame:
    """Flag documents whose UUID is booked already or repeats an earlier one.

    ``stamps`` has the document key and ``uuid``; documents without UUID give
    no row.  ``occurrence`` numbers documents sharing a UUID by their key; the
    ranking stays parallel even when one UUID is very frequent.
    """
    with_uuid = stamps.where(F.col("uuid").isNotNull()).select(*DOC_KEY, "uuid")
    booked = ledger_uuids(ledger, with_uuid).withColumn("in_ledger", F.lit(True))
    flagged = with_uuid.join(booked, "uuid", "left").withColumn(
        "in_ledger", F.coalesce(F.col("in_ledger"), F.lit(False)))
    ranked = group_row_number(flagged, ["uuid"], DOC_KEY, "occurrence")
    return ranked.select(
        *DOC_KEY, "uuid", "in_ledger", F.col("occurrence").cast("int").alias("occurrence"),
        (F.col("in_ledger") | (F.col("occurrence") > 1)).alias("duplicate"))


def vendor_facts(docs: DataFrame, headers: DataFrame, matched_lines: DataFrame,
                 companies: DataFrame, partners: DataFrame, currencies: DataFrame,
                 ledger: DataFrame, acting_company_id: int = 1,
                 refund_ledger: DataFrame | None = None) -> DataFrame:
    """Every document with the facts its vendor verdict needs.

    Adds to ``headers`` (readable documents) the company, partner, currency,
    refund link and line facts, and keeps unreadable documents with nulls.
    UUID duplicates are looked up in ``ledger``; the invoices that credit
    notes refer to in ``refund_ledger`` (default: the same ledger).
    """
    dup = ledger_uuids(ledger, headers.select("uuid")).select(
        F.col("uuid").alias("_dup"), F.lit(True).alias("_in_ledger"))
    related = ledger_uuids(refund_ledger if refund_ledger is not None else ledger,
                           headers.select(F.col("related_uuid").alias("uuid"))).select(
        F.col("uuid").alias("_rel"), F.lit(True).alias("_rel_found"))
    companies_by_vat = bounded_broadcast(company_by_own_partner(companies, partners).select(
        F.col("vat").alias("_c_vat"), "company_id"))
    partners_by_vat = partner_by_vat(partners, acting_company_id).select(
        F.col("vat").alias("_p_vat"), "partner_id")
    unmatched = matched_lines.groupBy(*DOC_KEY).agg(
        F.bool_or(F.col("product_id").isNull()).alias("_bad_lines"))

    h = headers.join(related, headers["related_uuid"] == F.col("_rel"), "left") \
        .join(dup, headers["uuid"] == F.col("_dup"), "left") \
        .join(companies_by_vat, headers["receiver_rfc"] == F.col("_c_vat"), "left") \
        .join(partners_by_vat, headers["issuer_rfc"] == F.col("_p_vat"), "left")
    h = resolve_currency(h, currencies)
    h = h.join(unmatched, DOC_KEY, "left").drop("_rel", "_dup", "_c_vat", "_p_vat")
    keys = docs.select(*DOC_KEY, "member_index", "batch_id", "received_at", "parse_error",
                       F.col("issuer_name"))
    return keys.join(h, DOC_KEY, "left")


def vendor_verdicts(facts: DataFrame, allowed_company_ids: Sequence[int] = (1, 2),
                    acting_company_id: int = 1) -> DataFrame:
    """state and error_code of each vendor document, first failure wins."""
    allowed = sorted(set(list(allowed_company_ids) + [acting_company_id]))
    checks = [
        (F.col("parse_error"), "ParseError"),
        (F.col("type") == "in_payment", "InvoiceNotProcessableError"),
        ((F.col("type") == "in_refund") & ~is_blank(F.col("related_uuid"))
         & F.col("_rel_found").isNull(), "MissingRelatedUUIDError"),
        (F.col("_in_ledger"), "DuplicateUUIDError"),
        (F.col("company_id").isNull(), "MissingCompanyError"),
        (~F.col("company_id").isin(allowed), "InvalidCompanyError"),
        (F.col("partner_id").isNull(), "MissingPartnerError"),
        (F.col("currency_id").isNull(), "InvalidCurrencyError"),
        (F.col("_bad_lines"), "InvalidProductLinesError"),
    ]
    code = first_failure(checks)
    state = (F.when(code.isNull(), "pending")
             .when(code == "InvoiceNotProcessableError", "skipped").otherwise("error"))
    return facts.withColumn("error_code", code).withColumn("state", state)


def customer_verdicts(docs: DataFrame, headers: DataFrame, matched_lines: DataFrame,
                      matched_taxes: DataFrame, partners: DataFrame, products: DataFrame,
                      acting_company_id: int = 1) -> DataFrame:
    """Verdict of each issued-invoice document: 'valid' or the first failure.

    Checks: company from the issuer's RFC (lowest active partner), that it is
    the acting company, the receiver partner, the first unmatched line tax
    (line order, transfers first), lines without product, and matched
    products without an income account.  No currency or UUID check.
    """
    by_vat = partner_by_vat(partners)
    company = by_vat.select(F.col("vat").alias("_c_vat"), F.col("partner_company_id").alias("company_id"),
                            F.lit(True).alias("_company_partner"))
    partner = by_vat.select(F.col("vat").alias("_p_vat"), "partner_id")
    first_miss = matched_taxes.where(~F.col("matched")).groupBy(*DOC_KEY).agg(
        F.min(F.struct("line_no", "tax_no", "kind")).alias("_miss"))
    accounts = products.select(F.col("product_id").alias("_pid"), "income_account_id")
    line_facts = matched_lines.join(accounts, F.col("product_id") == F.col("_pid"), "left") \
        .groupBy(*DOC_KEY).agg(
            F.bool_or(F.col("product_id").isNull()).alias("_bad_lines"),
            F.bool_or(F.col("product_id").isNotNull() & F.col("income_account_id").isNull())
            .alias("_no_account"))
    h = headers.join(company, headers["company_rfc"] == F.col("_c_vat"), "left") \
        .join(partner, headers["partner_rfc"] == F.col("_p_vat"), "left") \
        .join(first_miss, DOC_KEY, "left").join(line_facts, DOC_KEY, "left") \
        .drop("_c_vat", "_p_vat")
    facts = docs.select(*DOC_KEY, "member_index", "batch_id", "parse_error").join(h, DOC_KEY, "left")
    checks = [
        (F.col("parse_error"), "ParseError"),
        (F.col("company_id").isNull(), "MissingCompanyError"),
        (F.col("company_id") != F.lit(acting_company_id), "InvalidCompanyError"),
        (F.col("partner_id").isNull(), "MissingPartnerError"),
        (F.col("_miss.kind") == "transfer", "MissingTaxError"),
        (F.col("_miss.kind") == "withholding", "MissingRetentionError"),
        (F.col("_bad_lines"), "InvalidProductLinesError"),
        (F.col("_no_account"), "MissingAccountError"),
    ]
    code = first_failure(checks)
    return facts.withColumn("error_code", code) \
        .withColumn("state", F.when(code.isNull(), "valid").otherwise("error"))


def describe_errors(verdicts: DataFrame) -> DataFrame:
    """Add ``error_description`` from the error code."""
    labels = F.create_map(*[F.lit(x) for kv in ERROR_DESCRIPTIONS.items() for x in kv])
    return verdicts.withColumn("error_description", F.try_element_at(labels, F.col("error_code")))


def batch_summary(verdicts: DataFrame) -> DataFrame:
    """Per batch: documents, errors, valid (pending or skipped) and whether
    anything can be imported."""
    return verdicts.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("state") == "error").alias("errors"),
        F.count_if(F.col("state").isin("pending", "skipped")).alias("valid"),
    ).withColumn("can_import", F.col("valid") > 0)


def missing_master_data(verdicts: DataFrame, matched_lines: DataFrame) -> DataFrame:
    """Missing vendors and products that block documents, with the number of
    documents each blocks.

    ``verdicts`` carries issuer_rfc and issuer_name; ``matched_lines`` the
    vendor lines with their match.
    """
    blocked_p = verdicts.where(F.col("error_code") == "MissingPartnerError")
    partners = blocked_p.groupBy(F.col("issuer_rfc").alias("rfc")).agg(
        F.min(F.struct(*DOC_KEY, F.col("issuer_name").alias("n")))["n"].alias("name"),
        F.count_distinct(*DOC_KEY).alias("documents"))
    partners = partners.select(
        F.lit("partner").alias("kind"), F.lit(None).cast("string").alias("code"),
        F.lit(None).cast("string").alias("sat_code"), "rfc", "name",
        F.lit(None).cast("decimal(18,6)").alias("price"), "documents")
    blocked_docs = verdicts.where(F.col("error_code") == "InvalidProductLinesError").select(*DOC_KEY)
    lines = matched_lines.where(F.col("product_id").isNull()).join(blocked_docs, DOC_KEY, "left_semi")
    first = F.min(F.struct(*DOC_KEY, "line_no", F.col("description").alias("d"),
                           F.col("price_unit").alias("p")))
    products = lines.groupBy(F.col("product_code").alias("code"), "sat_code").agg(
        first.alias("f"), F.count_distinct(*DOC_KEY).alias("documents"))
    products = products.select(
        F.lit("product").alias("kind"), "code", "sat_code", F.lit(None).cast("string").alias("rfc"),
        F.col("f.d").alias("name"), F.col("f.p").cast("decimal(18,6)").alias("price"), "documents")
    return partners.unionByName(products)
