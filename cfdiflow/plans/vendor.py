"""Jobs of the vendor-bill path: matching, validation, pricing and totals."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cfdiflow.functions.joins import bounded_broadcast
from cfdiflow.functions.money import DEC2
from cfdiflow.operators import documents as D
from cfdiflow.operators import matching as M
from cfdiflow.operators import pricing as P
from cfdiflow.operators import validation as V
from cfdiflow.operators.accounts import analytic_defaults_by_key, map_default_accounts
from cfdiflow.operators.corrections import (apply_document_corrections, apply_line_corrections, corrected_totals,
                                            latest_corrections)
from cfdiflow.plans.common import Inputs

DOC_KEY = D.DOC_KEY
LINE_KEY = D.LINE_KEY


class VendorStage:
    """The staged vendor tables of one folder, built on demand."""

    def __init__(self, spark: SparkSession, folder: str, acting_company_id: int = 1,
                 allowed_company_ids: Sequence[int] = (1, 2), docs: DataFrame | None = None,
                 ledger: DataFrame | None = None, refund_ledger: DataFrame | None = None):
        self.inputs = Inputs(spark, folder)
        self.t = self.inputs.t
        self.acting = acting_company_id
        self.allowed = tuple(allowed_company_ids)
        self._docs = docs
        # ``ledger`` answers the duplicate check; ``refund_ledger`` the
        # invoices that credit notes refer to (by default the same).
        self.ledger = ledger if ledger is not None else self.t.ledger_invoices
        self.refund_ledger = refund_ledger if refund_ledger is not None else self.ledger

    @cached_property
    def docs(self) -> DataFrame:
        return self._docs if self._docs is not None else self.inputs.docs()

    @cached_property
    def headers(self) -> DataFrame:
        return D.vendor_headers(self.docs)

    @cached_property
    def lines(self) -> DataFrame:
        return D.explode_lines(self.docs)

    @cached_property
    def matched_lines(self) -> DataFrame:
        return M.match_vendor_products(self.priced_lines, self.t.products, self.acting)

    @cached_property
    def line_taxes(self) -> DataFrame:
        return M.match_taxes(D.explode_line_taxes(self.docs, "vendor"), self.t.taxes, "vendor")

    @cached_property
    def priced_lines(self) -> DataFrame:
        return P.priced_document_lines(self.docs, self.t.taxes)

    @cached_property
    def tax_lines(self) -> DataFrame:
        if self.edited:
            return P.vendor_tax_lines(self.docs, self.priced_lines, self.t.taxes, self.acting)
        return P.document_tax_lines(self.docs, self.t.taxes, self.acting)

    @cached_property
    def totals(self) -> DataFrame:
        if self.edited:
            return P.staged_totals(self.headers, self.priced_lines, self.tax_lines)
        return P.document_totals(self.docs, self.t.taxes, self.acting)

    @cached_property
    def facts(self) -> DataFrame:
        return V.vendor_facts(self.docs, self.headers, self.matched_lines, self.t.companies,
                              self.t.partners, self.t.currencies, self.ledger, self.acting,
                              refund_ledger=self.refund_ledger)

    @cached_property
    def verdicts(self) -> DataFrame:
        return V.vendor_verdicts(self.facts, self.allowed, self.acting)

    @cached_property
    def line_facts(self) -> DataFrame:
        """Every line with its product match, prices, matched tax ids and
        ledger account: the line-level input of verdicts, totals and the
        ledger lines."""
        from cfdiflow.operators.accounts import assign_ledger_accounts
        lines = P.price_lines(self.matched_lines, self.line_taxes) if self.edited else self.matched_lines
        return assign_ledger_accounts(lines, self.t.products, "vendor", self.default_account_id)

    default_account_id = 6000
    edited = False

    def edit_lines(self, lines: DataFrame) -> None:
        """Go on with ``lines``, edited ones of ``matched_lines``, which are priced anew."""
        self.__dict__["matched_lines"] = lines
        self.edited = True

    def materialize(self, session_stage) -> "VendorStage":
        """Stage line facts, tax lines, totals and verdicts once, so that the
        several tables an import writes read them instead of recomputing
        their lineage.  ``session_stage(df, name)`` writes and reads back."""
        self._use_lines(session_stage(self.line_facts, "vendor_line_facts"))
        self.__dict__["tax_lines"] = session_stage(self.tax_lines, "vendor_tax_lines")
        self.__dict__["totals"] = session_stage(self.totals, "vendor_totals")
        self.__dict__["verdicts"] = session_stage(self.verdicts, "vendor_verdicts")
        return self

    def _use_lines(self, facts: DataFrame) -> None:
        self.__dict__.update(line_facts=facts, matched_lines=facts, priced_lines=facts)

    def restore(self, table: Callable[[str], DataFrame]) -> "VendorStage":
        """Read what :meth:`materialize` wrote; ``table(name)`` reads one table."""
        self._use_lines(table("vendor_line_facts"))
        self.__dict__.update(tax_lines=table("vendor_tax_lines"), totals=table("vendor_totals"), verdicts=table("vendor_verdicts"))
        return self


def resolve_company(spark: SparkSession, folder: str, side: str = "vendor") -> DataFrame:
    """The company each readable document belongs to, from its RFC."""
    docs = D.valid_documents(Inputs(spark, folder).docs())
    t = Inputs(spark, folder).t
    out = M.resolve_company(docs.select(*DOC_KEY, "issuer_rfc", "receiver_rfc"),
                            t.companies, t.partners, side)
    return out.select(*DOC_KEY, "company_id")


def resolve_partner(spark: SparkSession, folder: str, side: str = "vendor",
                    acting_company_id: int = 1) -> DataFrame:
    """The counterparty partner of each readable document by exact RFC."""
    inputs = Inputs(spark, folder)
    docs = D.valid_documents(inputs.docs()).select(*DOC_KEY, "issuer_rfc", "receiver_rfc")
    return M.resolve_partner(docs, inputs.t.partners, side, acting_company_id).select(
        *DOC_KEY, "partner_id")


def resolve_delivery_address(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery-address partner of every partner."""
    return M.resolve_delivery_address(Inputs(spark, folder).t.partners)


def resolve_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Each readable document's currency resolved to an active currency."""
    inputs = Inputs(spark, folder)
    docs = D.valid_documents(inputs.docs()).select(*DOC_KEY, "currency_code")
    return M.resolve_currency(docs, inputs.t.currencies).select(
        *DOC_KEY, "currency_code", "currency_id", F.col("currency_status").alias("status"))


def match_vendor_products(spark: SparkSession, folder: str, acting_company_id: int = 1) -> DataFrame:
    """Each vendor line matched to a product of the acting company."""
    s = VendorStage(spark, folder, acting_company_id)
    return s.matched_lines.select(*LINE_KEY, "product_id", "match_count")


def match_customer_products(spark: SparkSession, folder: str) -> DataFrame:
    """Each issued-invoice line matched to a product by its (composite) code."""
    inputs = Inputs(spark, folder)
    lines = D.explode_lines(inputs.docs())
    return M.match_customer_products(lines, inputs.t.products).select(
        *LINE_KEY, "product_id", "match_count")


def match_taxes(spark: SparkSession, folder: str, side: str = "vendor") -> DataFrame:
    """Each line tax entry matched to a configured tax by signed rate and use."""
    inputs = Inputs(spark, folder)
    entries = D.explode_line_taxes(inputs.docs(), side)
    return M.match_taxes(entries, inputs.t.taxes, side).select(
        *LINE_KEY, "tax_no", "tax_id", "matched")


def product_candidates(spark: SparkSession, folder: str, acting_company_id: int = 1,
                       code_only: bool = False) -> DataFrame:
    """Candidate products for each unmatched vendor line."""
    s = VendorStage(spark, folder, acting_company_id)
    return M.product_candidates(s.matched_lines, s.t.products, acting_company_id, code_only)


def link_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Credit notes linked to the booked invoice they refund."""
    s = VendorStage(spark, folder)
    return M.link_refunds(s.headers, s.t.ledger_invoices).select(
        *DOC_KEY, "related_uuid", "refund_of", "origin", "missing")


def deduplicate_uuids(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose UUID is already booked or repeats an earlier document."""
    s = VendorStage(spark, folder)
    return V.deduplicate_uuids(s.docs, s.t.ledger_invoices)


def validate_vendor_documents(spark: SparkSession, folder: str, acting_company_id: int = 1,
                              allowed_company_ids: Sequence[int] = (1, 2)) -> DataFrame:
    """The preview verdict of every uploaded vendor document."""
    s = VendorStage(spark, folder, acting_company_id, allowed_company_ids)
    return s.verdicts.select(*DOC_KEY, "batch_id", "state", "error_code")


def batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Files, errors and importable documents per upload batch."""
    return V.batch_summary(VendorStage(spark, folder).verdicts)


def missing_master_data(spark: SparkSession, folder: str) -> DataFrame:
    """Missing vendors and products that block documents."""
    s = VendorStage(spark, folder)
    return V.missing_master_data(s.verdicts, s.matched_lines)


def price_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every vendor line priced: net price, subtotal, taxes and total."""
    s = VendorStage(spark, folder)
    return s.priced_lines.select(*LINE_KEY, "net_price", "subtotal", "total_taxes", "total")


def vendor_tax_lines(spark: SparkSession, folder: str, acting_company_id: int = 1) -> DataFrame:
    """Document-level tax lines of vendor bills."""
    return VendorStage(spark, folder, acting_company_id).tax_lines


def staged_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Untaxed, tax and total amounts of every vendor document."""
    return VendorStage(spark, folder).totals


def ledger_totals(spark: SparkSession, folder: str, side: str = "vendor") -> DataFrame:
    """Ledger header totals of each readable document for either path."""
    s = VendorStage(spark, folder)
    if side == "vendor":
        header_tax = s.totals.select(*DOC_KEY, F.col("amount_tax").alias("header_tax"))
        return P.ledger_totals(s.headers, s.priced_lines, header_tax)
    if side == "customer":
        from cfdiflow.plans.customer import CustomerStage
        c = CustomerStage(spark, folder)
        header_tax = c.headers.select(*DOC_KEY, F.col("declared_tax").alias("header_tax"))
        return P.ledger_totals(c.headers, c.priced_lines, header_tax)
    raise ValueError(f"unknown side {side!r}")


def assign_ledger_accounts(spark: SparkSession, folder: str, side: str = "vendor",
                           default_account_id: int = 6000) -> DataFrame:
    """The ledger account of every staged line, from its matched product."""
    from cfdiflow.operators.accounts import assign_ledger_accounts as assign
    inputs = Inputs(spark, folder)
    lines = D.explode_lines(inputs.docs())
    if side == "vendor":
        matched = M.match_vendor_products(lines, inputs.t.products)
    else:
        matched = M.match_customer_products(lines, inputs.t.products)
    return assign(matched, inputs.t.products, side, default_account_id).select(
        *LINE_KEY, "account_id", "source", "error")


def build_vendor_lines(spark: SparkSession, folder: str, acting_company_id: int = 1,
                       allowed_company_ids: Sequence[int] = (1, 2), default_account_id: int = 6000) -> DataFrame:
    """The lines of importable vendor bills as ledger lines ready to post.

    Lines whose product has no account take the default one, as the partner's
    fiscal position maps it.  The analytic account is the company's expense
    default for the product, else for its category.
    """
    s = VendorStage(spark, folder, acting_company_id, allowed_company_ids)
    s.default_account_id = default_account_id
    t = s.t
    positions = t.partners.select("partner_id", "position_id")
    pending = s.verdicts.where(F.col("state") == "pending").select(*DOC_KEY, "company_id", "partner_id") \
        .join(positions, "partner_id", "left")
    by_product, by_category = analytic_defaults_by_key(t.analytic_defaults)
    lines = map_default_accounts(s.line_facts.join(pending, DOC_KEY), t.master_records, default_account_id) \
        .join(t.products.select("product_id", "uom_id", "category_id"), "product_id", "left") \
        .join(by_product, ["company_id", "product_id"], "left").join(by_category, ["company_id", "category_id"], "left")
    return lines.select(
        *LINE_KEY, "product_id", "uom_id", "description", "quantity", "price_unit", "discount", "subtotal",
        "account_id", F.coalesce("p_expense", "c_expense").alias("analytic_id"),
        F.array_join(F.array_sort(F.array_distinct("tax_ids")).cast("array<string>"), ",").alias("tax_ids"))


def vendor_tax_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Declared against computed tax and totals of importable vendor bills,
    per company, month and issuer."""
    s = VendorStage(spark, folder)
    pending = s.verdicts.where(F.col("state") == "pending").select(
        *DOC_KEY, "company_id", "issued_at", "issuer_rfc", "declared_tax",
        F.col("declared_total").alias("_declared_total"))
    rows = pending.join(s.totals, DOC_KEY, "left")
    zero = F.lit(0).cast(DEC2)
    return rows.groupBy(
        "company_id", F.trunc(F.col("issued_at").cast("date"), "month").alias("month"), "issuer_rfc"
    ).agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum(F.coalesce(F.col("declared_tax"), zero)).cast(DEC2).alias("declared_tax"),
        F.sum(F.coalesce(F.col("amount_tax"), zero)).cast(DEC2).alias("computed_tax"),
        F.sum(F.coalesce(F.col("_declared_total"), zero)).cast(DEC2).alias("declared_total"),
        F.sum(F.coalesce(F.col("amount_total"), zero)).cast(DEC2).alias("computed_total"),
        F.count_if(F.coalesce(F.col("total_diff") != 0, F.lit(False))).alias("mismatches"),
    )


def enable_currencies(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Currencies that readable documents need: activated, already active or
    unknown, with how many documents use each code.

    Writes the next version of the currency table, with those currencies
    active, to ``output`` (a new folder below the checkpoint folder when not
    given).
    """
    from cfdiflow import session
    from cfdiflow.operators.maintenance import currencies_needed
    inputs = Inputs(spark, folder)
    report, next_table = currencies_needed(D.valid_documents(inputs.docs()), inputs.t.currencies)
    next_table.write.mode("overwrite").parquet(output or session.work_dir(spark, "currencies"))
    return report


def vendor_verdict_summary(spark: SparkSession, folder: str, acting_company_id: int = 1,
                           allowed_company_ids: Sequence[int] = (1, 2)) -> DataFrame:
    """Which vendor bills can be booked, for how much, and why not the rest:
    document count and declared total by state, error code and currency."""
    s = VendorStage(spark, folder, acting_company_id, allowed_company_ids)
    return s.verdicts.groupBy("state", "error_code", "currency_code").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum(F.coalesce(F.col("declared_total"), F.lit(0))).cast(DEC2).alias("declared_total"))


def revalidate_staged(spark: SparkSession, folder: str, staged_verdicts: DataFrame | None = None,
                      staged_lines: DataFrame | None = None, acting_company_id: int = 1,
                      allowed_company_ids: Sequence[int] = (1, 2)) -> DataFrame:
    """Re-run header matching and validation over staged documents.

    ``staged_verdicts`` (doc key, state, error_code) are the verdicts kept
    from the preview and ``staged_lines`` the staged lines with their
    product (corrections included); both default to a fresh staging.  Lines
    are not rebuilt, so corrections survive; header matching, refund links,
    UUID checks and the verdict use the current master data and ledger.
    """
    s = VendorStage(spark, folder, acting_company_id, allowed_company_ids)
    previous = staged_verdicts if staged_verdicts is not None else s.verdicts
    lines = staged_lines if staged_lines is not None else s.matched_lines
    facts = V.vendor_facts(s.docs, s.headers, lines, s.t.companies, s.t.partners, s.t.currencies,
                           s.t.ledger_invoices, acting_company_id)
    current = V.vendor_verdicts(facts, allowed_company_ids, acting_company_id)
    from cfdiflow.operators.corrections import revalidate
    return revalidate(previous, current)


def corrected_lines(stage: VendorStage) -> DataFrame:
    """The staged lines with the preview's edits of product, discount and
    analytic account."""
    edits = latest_corrections(stage.t.preview_corrections.where("line_no IS NOT NULL"), LINE_KEY,
                               ["product_id", "discount", "analytic_id"])
    return apply_line_corrections(stage.matched_lines.withColumn("analytic_id", F.lit(None).cast("bigint")), edits)


def apply_corrections(spark: SparkSession, folder: str, acting_company_id: int = 1) -> DataFrame:
    """Partner and recomputed totals of every document after the preview's edits.

    Edits without ``line_no`` set the document's partner, the others a line's
    product (where none matched), discount and analytic account.  Of several
    edits of one field the last counts.
    """
    s = VendorStage(spark, folder, acting_company_id)
    edits = s.t.preview_corrections
    partners = latest_corrections(edits.where("line_no IS NULL"), DOC_KEY, ["partner_id"])
    lines = corrected_lines(s)
    headers = apply_document_corrections(
        s.headers.join(s.verdicts.select(*DOC_KEY, "partner_id"), DOC_KEY, "left"), partners)
    _, totals = corrected_totals(headers, lines, s.line_taxes,
                                 lambda priced: P.vendor_tax_lines(s.docs, priced, s.t.taxes, s.acting))
    counts = lines.groupBy(*DOC_KEY).agg(F.count_if("corrected").alias("corrected_lines"))
    return headers.select(*DOC_KEY, "partner_id").join(counts, DOC_KEY, "left").join(totals, DOC_KEY, "left").select(
        *DOC_KEY, "partner_id", F.coalesce("corrected_lines", F.lit(0)).alias("corrected_lines"),
        "amount_untaxed", "amount_tax", "amount_total", "total_diff")


def resolve_payment_terms(spark: SparkSession, folder: str, terms: DataFrame | None = None,
                          acting_company_id: int = 1) -> DataFrame:
    """Each document's payment conditions and fiscal position.

    The conditions text is matched by exact name to ``terms`` (term_id,
    name; lowest id wins), by default the active ones of the master data.  The
    fiscal position is the vendor partner's own position, since documents
    carry no position code.
    """
    s = VendorStage(spark, folder, acting_company_id)
    docs = D.valid_documents(s.docs).select(*DOC_KEY, "term_name", "issuer_rfc")
    docs = M.resolve_partner(docs, s.t.partners, "vendor", acting_company_id)
    positions = s.t.partners.select(F.col("partner_id").alias("_pp"), "position_id")
    out = docs.join(positions, F.col("partner_id") == F.col("_pp"), "left").drop("_pp")
    if terms is None:
        terms = s.t.master_records.where((F.col("kind") == "payment_term") & F.col("active")) \
            .select(F.col("record_id").alias("term_id"), "name")
    first = terms.groupBy(F.col("name").alias("_tn")).agg(F.min("term_id").alias("term_id"))
    out = out.join(bounded_broadcast(first), F.col("term_name") == F.col("_tn"), "left").drop("_tn")
    return out.select(*DOC_KEY, "term_name",
                      (F.col("term_name").isNotNull() & (F.col("term_name") != "")).alias("has_payment_term"),
                      "term_id", "partner_id", "position_id")


def resolve_sat_codes(spark: SparkSession, folder: str, sat_codes: DataFrame | None = None) -> DataFrame:
    """Each staged line's SAT product-service code checked and looked up.

    ``sat_codes`` (sat_code_id, code, name) is the tax authority's catalog, by
    default the active rows of the stored one; the first row per code is
    attached.  A well-formed code has eight digits.
    """
    s = VendorStage(spark, folder)
    lines = s.lines.select(*LINE_KEY, "sat_code")
    lines = lines.withColumn("well_formed", F.coalesce(F.col("sat_code").rlike(r"^\d{8}$"), F.lit(False)))
    if sat_codes is None:
        sat_codes = s.t.sat_product_codes.where("active").select(F.col("sat_id").alias("sat_code_id"), "code", "name")
    first = sat_codes.groupBy(F.col("code").alias("_sc")).agg(
        F.min(F.struct("sat_code_id", "name")).alias("_e"))
    return lines.join(bounded_broadcast(first), F.col("sat_code") == F.col("_sc"), "left").select(
        *LINE_KEY, "sat_code", "well_formed", F.col("_e.sat_code_id").alias("sat_code_id"),
        F.col("_e.name").alias("sat_name"))
