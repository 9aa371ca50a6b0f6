"""Jobs over the booked ledger, the catalogs and the partner addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cfdiflow import session
from cfdiflow.operators import accounts as A
from cfdiflow.operators import addresses as AD
from cfdiflow.operators import catalogs as C
from cfdiflow.operators import maintenance as MT
from cfdiflow.operators import reports as R
from cfdiflow.operators import trade as T
from cfdiflow.operators.documents import valid_documents
from cfdiflow.plans.common import Inputs
from cfdiflow.sources.tables import Tables

LINE_KEY = ["invoice_id", "line_no"]


# Catalogs

def install_address_catalogs(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load the four address catalogs; unresolved lines come back as rejects.

    Writes one table per catalog and a reject table below ``output`` (a new
    folder below the checkpoint folder when not given) and returns the
    installed rows read back.
    """
    t = Inputs(spark, folder).t
    installed = C.install_address_catalogs(t.catalog_lines)
    target = output or session.work_dir(spark, "address_catalogs")
    staged = session.stage(installed, "address_catalogs", f"{target}/all")
    C.write_address_catalogs(staged, target)
    return staged


def build_tariff_fractions(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder).t
    return C.build_tariff_fractions(t.catalog_lines, t.units)


def build_colonies(spark: SparkSession, folder: str) -> DataFrame:
    return C.build_colonies(Inputs(spark, folder).t.catalog_lines)


def build_state_divisions(spark: SparkSession, folder: str) -> DataFrame:
    return C.build_state_divisions(Inputs(spark, folder).t.catalog_lines)


def build_zipcodes(spark: SparkSession, folder: str) -> DataFrame:
    return C.build_zipcodes(Inputs(spark, folder).t.catalog_lines)


def tariffs_by_unit(spark: SparkSession, folder: str) -> DataFrame:
    return C.tariffs_by_unit(Inputs(spark, folder).t.catalog_lines)


def filter_catalog(spark: SparkSession, folder: str, text: str = "acero") -> DataFrame:
    return C.filter_catalog(Inputs(spark, folder).t.catalog_lines, text)


def search_catalog(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    """Colonies matching municipality-name prefixes, up to ``limit`` per term."""
    lines = Inputs(spark, folder).t.catalog_lines
    return C.search_catalog(C.municipality_terms(lines), lines, limit)


def answer_catalog_searches(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    """Users' quick searches over all place and customs catalogs answered."""
    t = Inputs(spark, folder).t
    return C.answer_searches(t.catalog_searches, C.searchable_entries(t.catalog_lines, t.units, t.master_records), limit)


def apply_catalog_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Users' list filters applied to the place and tariff catalogs."""
    t = Inputs(spark, folder).t
    return C.apply_filters(t.catalog_searches, t.catalog_lines)


# Addresses

def complete_addresses(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder).t
    return AD.complete_addresses(t.partners, t.catalog_lines)


def check_address_combinations(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder).t
    return AD.check_address_combinations(t.partners, t.catalog_lines)


def denormalize_addresses(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder).t
    return AD.denormalize_addresses(t.partners, t.catalog_lines)


def cleanse_partner_addresses(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every partner's address completed, named and checked.

    Writes the next version of the addresses to ``output`` (a new folder below
    the checkpoint folder when not given) and returns it read back.
    """
    t = Inputs(spark, folder).t
    return session.stage(AD.cleanse_addresses(t.partners, t.catalog_lines), "partner_addresses", output)


def company_addresses(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder).t
    return AD.company_addresses(t.companies, t.partners)


def push_company_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Write each company's stored locality, colony and municipality keys onto
    its partner row; returns the company partner rows of the next partner
    table."""
    t = Inputs(spark, folder).t
    pushed = AD.push_company_addresses(t.partners, t.companies, AD.company_addresses(t.companies, t.partners))
    return pushed.join(t.companies.select("partner_id"), "partner_id", "left_semi").select(
        "partner_id", "locality_code", "colony_code", "municipality_code", "updated")


# Ledger maintenance and accounts

def backup_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    lines = Inputs(spark, folder).t.ledger_lines
    return MT.backup_identifiers(lines).select(*LINE_KEY, "client_item", "client_item_backup")


def restore_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    lines = Inputs(spark, folder).t.ledger_lines
    return MT.restore_identifiers(lines).select(*LINE_KEY, "client_item", "client_item_backup")


def assign_analytic_accounts(spark: SparkSession, folder: str, overwrite: bool = False) -> DataFrame:
    t = Inputs(spark, folder).t
    out = A.assign_analytic_accounts(t.ledger_lines, t.ledger_invoices, t.products, t.analytic_defaults, overwrite)
    return out.select(*LINE_KEY, "analytic_id")


def analytic_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Income and expense per company, analytic account and month."""
    t = Inputs(spark, folder).t
    return A.analytic_statement(t.ledger_invoices, t.ledger_lines, t.products, t.analytic_defaults, t.companies, t.fx_rates)


def compose_line_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder).t
    return R.compose_line_identifiers(t.ledger_lines, t.products)


def invoices_to_stamp(spark: SparkSession, folder: str) -> DataFrame:
    return R.invoices_to_stamp(Inputs(spark, folder).t.ledger_invoices)


def report_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return R.report_manifest(Inputs(spark, folder).t.ledger_invoices)


def legend_complements(spark: SparkSession, folder: str) -> DataFrame:
    return R.legend_complements(Inputs(spark, folder).t.ledger_invoices)


def buyer_addendas(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder).t
    return R.buyer_addendas(t.ledger_invoices, t.partners)


def foreign_receivers(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder).t
    return T.foreign_receivers(t.ledger_invoices, t.partners)


def audit_product_brands(spark: SparkSession, folder: str) -> DataFrame:
    return T.audit_product_brands(Inputs(spark, folder).t.products)


# Taxes and printed data

def report_line_taxes(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder).t
    return R.report_line_taxes(t.ledger_lines, t.taxes)


def tax_group_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder).t
    return R.tax_group_totals(t.ledger_invoices, t.ledger_lines, t.taxes, t.currencies)


def archive_sources(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    docs = valid_documents(inputs.docs())
    return R.archive_sources(inputs.t.ledger_invoices, docs, inputs.t.cfdi_uploads)


def verification_links(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return R.verification_links(inputs.t.ledger_invoices, valid_documents(inputs.docs()))


def report_headers(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return R.report_headers(inputs.t.ledger_invoices, valid_documents(inputs.docs()), inputs.t.partners)


def print_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of every printed invoice, in print order."""
    t = Inputs(spark, folder).t
    return R.printed_rows(t.ledger_invoices, t.ledger_lines, t.products, t.taxes, t.currencies,
                          verification_links(spark, folder))


def reconcile_ledger_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Booked invoices that differ from their document or have none, and
    documents that were never booked."""
    inputs = Inputs(spark, folder)
    t = inputs.t
    return R.reconcile_documents(t.ledger_invoices, t.ledger_lines, t.taxes, valid_documents(inputs.docs()))


# Foreign trade

def _enriched(spark: SparkSession, folder: str) -> tuple[Inputs, DataFrame]:
    inputs = Inputs(spark, folder)
    t = inputs.t
    return inputs, T.enrich_trade_lines(t.ledger_lines, t.ledger_invoices, t.products, t.catalog_lines, t.units)


def _customs_values(spark: SparkSession, folder: str, trade_only: bool = False) -> tuple[Inputs, DataFrame]:
    """Customs values of ledger lines; with ``trade_only``, of export
    invoice lines only, filtered before valuation so that the bulk of the
    ledger (domestic lines) is dropped at the invoice join."""
    inputs, enriched = _enriched(spark, folder)
    if trade_only:
        enriched = enriched.where(F.col("is_trade"))
    return inputs, T.customs_line_values(enriched, inputs.t.units, inputs.t.fx_rates)


def enrich_trade_lines(spark: SparkSession, folder: str) -> DataFrame:
    _, e = _enriched(spark, folder)
    return e.select(*LINE_KEY, F.coalesce("is_trade", F.lit(False)).alias("is_trade"), "tariff_code",
                    "customs_code", "customs_uom_id", "brand", "model", "sub_model", "serial")


def convert_units(spark: SparkSession, folder: str) -> DataFrame:
    inputs, e = _enriched(spark, folder)
    out = T.convert_units(e.where(F.col("customs_uom_id").isNotNull()), inputs.t.units)
    return out.select(*LINE_KEY, "customs_uom_id", "customs_quantity", "customs_price", "incompatible")


def convert_currency(spark: SparkSession, folder: str, target: str = "USD") -> DataFrame:
    t = Inputs(spark, folder).t
    return T.convert_currency(t.ledger_invoices, t.ledger_lines, t.fx_rates, t.currencies, target)


def customs_line_values(spark: SparkSession, folder: str) -> DataFrame:
    _, v = _customs_values(spark, folder)
    return v.select(*LINE_KEY, "customs_quantity", "usd_price", "usd_value")


def customs_totals(spark: SparkSession, folder: str) -> DataFrame:
    inputs, v = _customs_values(spark, folder, trade_only=True)
    return T.customs_totals(v, inputs.t.ledger_invoices)


def customs_quantity_by_product(spark: SparkSession, folder: str) -> DataFrame:
    _, v = _customs_values(spark, folder, trade_only=True)
    return T.customs_quantity_by_product(v)


def audit_trade_invoices(spark: SparkSession, folder: str) -> DataFrame:
    inputs, v = _customs_values(spark, folder, trade_only=True)
    return T.audit_trade_invoices(inputs.t.ledger_invoices, v)


def report_lines(spark: SparkSession, folder: str) -> DataFrame:
    inputs, v = _customs_values(spark, folder, trade_only=True)
    t = inputs.t
    return R.report_lines(t.ledger_lines, t.products, t.taxes, v)


def value_export_invoices(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Value every export invoice for customs end to end.

    Writes the customs values of trade lines and the invoice USD totals as
    Parquet below ``output`` (a new folder below the checkpoint folder when
    not given) and returns the line values read back.
    """
    inputs, v = _customs_values(spark, folder, trade_only=True)
    totals = T.customs_totals(v, inputs.t.ledger_invoices)
    target = output or session.work_dir(spark, "export_values")
    totals_staged = session.stage(totals, "invoice_customs_totals", f"{target}/invoice_customs_totals")
    lines = v.where(F.coalesce(F.col("is_trade"), F.lit(False))).join(
        totals_staged.select("invoice_id", F.col("total_usd").alias("invoice_total_usd")), "invoice_id", "left")
    return session.stage(lines.select(
        *LINE_KEY, "tariff_code", "customs_code", "customs_quantity", "usd_price", "usd_value", "invoice_total_usd"),
        "line_customs_values", f"{target}/line_customs_values")


def _trade_xml(t: Tables, invoices: DataFrame, values: DataFrame) -> DataFrame:
    """The foreign-trade XML complement of each export invoice in ``invoices``."""
    return T.trade_complements(
        invoices, values, T.customs_totals(values, invoices), t.partners, t.companies,
        AD.denormalize_addresses(t.partners, t.catalog_lines), t.fx_rates,
        R.compose_line_identifiers(values.select(*LINE_KEY, "product_id", "client_item"), t.products),
        t.master_records.where("kind = 'country' AND active AND in_europe"))


def render_trade_complements(spark: SparkSession, folder: str) -> DataFrame:
    """The foreign-trade XML complement of each export invoice."""
    inputs, v = _customs_values(spark, folder, trade_only=True)
    return _trade_xml(inputs.t, inputs.t.ledger_invoices, v)


def prepare_stamping_batch(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Which open invoices can go to stamping, and what each adds to its XML.

    An invoice that breaks a trade rule of its own is held back, with the rules
    as ``problems``; those that its lines break are ``warnings``.  Only the
    invoices of the batch are valued and rendered.  Writes ``ready`` and ``held``
    invoices as two tables below ``output`` (a new folder below the checkpoint
    folder when not given) and returns both.
    """
    t = Inputs(spark, folder).t
    target = output or session.work_dir(spark, "stamping_batch")
    waiting = R.invoices_to_stamp(t.ledger_invoices).where(F.col("state").isin("open", "paid")).select("invoice_id")
    batch = session.stage(t.ledger_invoices.join(waiting, "invoice_id", "left_semi"), "stamping_invoices")
    enriched = T.enrich_trade_lines(t.ledger_lines, batch, t.products, t.catalog_lines, t.units).where("is_trade")
    values = session.stage(T.customs_line_values(enriched, t.units, t.fx_rates), "stamping_values")

    def rules(of_invoice: bool) -> Column:
        own = F.col("product_id").isNull() if of_invoice else F.col("product_id").isNotNull()
        return F.array_join(F.sort_array(F.collect_set(F.when(own, F.col("rule")))), ",")
    broken = session.stage(T.audit_trade_invoices(batch, values).groupBy("invoice_id").agg(
        rules(True).alias("problems"), rules(False).alias("warnings")), "stamping_rules")
    passed = batch.join(broken.where("problems <> ''"), "invoice_id", "left_anti")
    receivers = T.foreign_receivers(batch, t.partners).select("invoice_id", "num_reg_id_trib", "residencia_fiscal")
    trade = _trade_xml(t, passed, values).withColumnRenamed("xml", "trade_xml")
    legends = R.legend_xml(R.legend_complements(batch)).withColumnRenamed("xml", "legend_xml")
    addendas = R.buyer_addendas(batch, t.partners).select("invoice_id", "addenda")
    out = batch.select("invoice_id")
    for part in (broken, receivers, trade, legends, addendas):
        out = out.join(part, "invoice_id", "left")
    problems = F.coalesce("problems", F.lit(""))
    staged = session.stage(out.select(
        "invoice_id", (problems == "").alias("ready"), problems.alias("problems"),
        F.coalesce("warnings", F.lit("")).alias("warnings"), "num_reg_id_trib", "residencia_fiscal",
        "trade_xml", "legend_xml", "addenda"), "stamping_batch")
    ready = session.stage(staged.where("ready"), "ready", f"{target}/ready")
    return ready.unionByName(session.stage(staged.where("NOT ready"), "held", f"{target}/held"))


def render_legend_complements(spark: SparkSession, folder: str) -> DataFrame:
    """The ``LeyendasFiscales`` XML of each invoice that has fiscal legends."""
    return R.legend_xml(R.legend_complements(Inputs(spark, folder).t.ledger_invoices))


def render_buyer_addendas(spark: SparkSession, folder: str, root_tag: str = "Addenda") -> DataFrame:
    """The buyer addenda XML of each customer invoice whose partner (or its
    parent) selects an addenda."""
    t = Inputs(spark, folder).t
    return R.buyer_addenda_xml(R.buyer_addendas(t.ledger_invoices, t.partners), root_tag)
