"""Matching documents and lines to master data.

Every lookup is a left join against a dimension first reduced to one row per
key (the lowest id wins), so a lookup never multiplies rows and misses reach
validation.  Small fixed tables (companies, currencies, taxes) are broadcast;
growing ones (partners, products, the ledger) are left to adaptive execution,
which broadcasts them only when their measured size allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cfdiflow.functions.joins import bounded_broadcast
from cfdiflow.functions.text import blank_to_null, is_blank
from cfdiflow.operators.documents import DOC_KEY, LINE_KEY

PRODUCT_CODE_SEP = "{=}"


def _nonblank(df: DataFrame, col: str) -> DataFrame:
    return df.where(~is_blank(F.col(col)))


def company_by_own_partner(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """(vat, company_id): the lowest company whose own partner has that RFC."""
    own = companies.select("company_id", "partner_id").join(
        partners.select("partner_id", "vat"), "partner_id")
    return _nonblank(own, "vat").groupBy("vat").agg(F.min("company_id").alias("company_id"))


def partner_by_vat(partners: DataFrame, company_id: int | None = None) -> DataFrame:
    """(vat, partner_id, partner_company_id): the lowest active partner per RFC.

    With ``company_id`` only partners of that company are candidates.
    """
    cand = partners.where(F.col("active"))
    if company_id is not None:
        cand = cand.where(F.col("company_id") == F.lit(company_id))
    first = F.min(F.struct("partner_id", "company_id"))
    return _nonblank(cand, "vat").groupBy("vat").agg(first.alias("p")).select(
        "vat", F.col("p.partner_id").alias("partner_id"),
        F.col("p.company_id").alias("partner_company_id"))


def resolve_company(headers: DataFrame, companies: DataFrame, partners: DataFrame,
                    side: str = "vendor") -> DataFrame:
    """Add ``company_id`` from the company-side RFC of each document.

    Vendor: the receiver's RFC names the company through the company's own
    partner.  Customer: the issuer's RFC names an active partner (lowest id),
    whose company is taken.  ``headers`` needs ``receiver_rfc`` (vendor) or
    ``issuer_rfc`` (customer).
    """
    if side == "vendor":
        lookup = bounded_broadcast(company_by_own_partner(companies, partners))
        out = headers.join(lookup.withColumnRenamed("vat", "_rfc"),
                           headers["receiver_rfc"] == F.col("_rfc"), "left")
        return out.drop("_rfc")
    if side == "customer":
        lookup = partner_by_vat(partners).select(
            F.col("vat").alias("_rfc"), F.col("partner_company_id").alias("company_id"),
            F.col("partner_id").alias("company_partner_id"))
        out = headers.join(lookup, headers["issuer_rfc"] == F.col("_rfc"), "left")
        return out.drop("_rfc")
    raise ValueError(f"unknown side {side!r}")


def resolve_partner(headers: DataFrame, partners: DataFrame, side: str = "vendor",
                    acting_company_id: int = 1) -> DataFrame:
    """Add ``partner_id``: the counterparty by exact RFC.

    Vendor: the issuer, among partners of the acting company.  Customer: the
    receiver, among partners of any company.
    """
    if side == "vendor":
        lookup, rfc = partner_by_vat(partners, acting_company_id), "issuer_rfc"
    elif side == "customer":
        lookup, rfc = partner_by_vat(partners), "receiver_rfc"
    else:
        raise ValueError(f"unknown side {side!r}")
    lookup = lookup.select(F.col("vat").alias("_rfc"), "partner_id")
    return headers.join(lookup, headers[rfc] == F.col("_rfc"), "left").drop("_rfc")


def resolve_delivery_address(partners: DataFrame) -> DataFrame:
    """(partner_id, shipping_id): the lowest active direct child of type
    'delivery', else the partner itself."""
    children = partners.where(
        F.col("active") & (F.col("address_type") == "delivery") & F.col("parent_id").isNotNull()
    ).groupBy(F.col("parent_id").alias("partner_id")).agg(F.min("partner_id").alias("_child"))
    return partners.select("partner_id").join(children, "partner_id", "left").select(
        "partner_id", F.coalesce("_child", "partner_id").alias("shipping_id"))


def resolve_currency(headers: DataFrame, currencies: DataFrame) -> DataFrame:
    """Add ``currency_id`` (an active currency with exactly the code) and a
    ``currency_status``: ok, inactive, unknown or missing."""
    by_code = currencies.groupBy("code").agg(
        F.min(F.when(F.col("active"), F.col("currency_id"))).alias("currency_id"),
        F.count(F.lit(1)).alias("_known"))
    out = headers.join(bounded_broadcast(by_code), headers["currency_code"] == by_code["code"], "left")
    status = (F.when(is_blank(F.col("currency_code")), "missing")
              .when(F.col("currency_id").isNotNull(), "ok")
              .when(F.col("_known").isNotNull(), "inactive")
              .otherwise("unknown"))
    return out.withColumn("currency_status", status).drop("code", "_known")


_NO_SAT = "\u0000"


def match_vendor_products(lines: DataFrame, products: DataFrame,
                          acting_company_id: int = 1) -> DataFrame:
    """Add ``product_id`` and ``match_count`` to vendor lines.

    Candidates are active products of the acting company.  A line with both
    SAT code and product code must match both; with only a product code it
    matches on the code; a SAT code alone never matches.  Only a single
    candidate sets the product.
    """
    cand = products.where(F.col("active") & (F.col("company_id") == F.lit(acting_company_id)))
    cand = cand.select(blank_to_null("code").alias("code"), blank_to_null("sat_code").alias("sat_code"),
                       "product_id").where(F.col("code").isNotNull())
    both = cand.where(F.col("sat_code").isNotNull()).groupBy("code", "sat_code").agg(
        F.count(F.lit(1)).alias("_n"), F.min("product_id").alias("_pid"))
    code_only = cand.groupBy("code").agg(
        F.count(F.lit(1)).alias("_n"), F.min("product_id").alias("_pid")) \
        .withColumn("sat_code", F.lit(_NO_SAT))
    keyed = both.unionByName(code_only).withColumnsRenamed({"code": "_k_code", "sat_code": "_k_sat"})
    pc, sc = blank_to_null(F.col("product_code")), blank_to_null(F.col("sat_code"))
    probe = lines.withColumn("_p_code", pc).withColumn("_p_sat", F.coalesce(sc, F.lit(_NO_SAT)))
    out = probe.join(keyed, (F.col("_p_code") == F.col("_k_code")) & (F.col("_p_sat") == F.col("_k_sat")),
                     "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("int")
    return out.withColumn("match_count", n) \
        .withColumn("product_id", F.when(n == 1, F.col("_pid"))) \
        .drop("_p_code", "_p_sat", "_k_code", "_k_sat", "_n", "_pid")


def code_prefix(code: Column) -> Column:
    """The part of a composite code before the first ``{=}``; null when there
    is no separator or the part is empty."""
    pos = F.instr(code, PRODUCT_CODE_SEP)
    return F.when(pos > 1, F.substring(code, F.lit(1), pos - 1))


def match_customer_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_id`` and ``match_count`` to issued-invoice lines.

    Active products of any company, by the whole code first, then by the
    part before ``{=}`` of a composite code.
    """
    by_code = products.where(F.col("active") & ~is_blank(F.col("code"))).groupBy("code").agg(
        F.count(F.lit(1)).alias("_n"), F.min("product_id").alias("_pid"))
    # Prefixes are looked up once per composite code, so that lines meet one join only.
    composite = lines.select(F.col("product_code").alias("_whole")).where(code_prefix(F.col("_whole")).isNotNull()).distinct()
    by_prefix = composite.withColumn("code", code_prefix(F.col("_whole"))).join(by_code, "code") \
        .select(F.col("_whole").alias("code"), "_n", "_pid").join(by_code.select("code"), "code", "left_anti")
    found = by_code.unionByName(by_prefix).withColumnRenamed("code", "_code")
    out = lines.join(found, F.col("product_code") == F.col("_code"), "left")
    n = F.coalesce("_n", F.lit(0)).cast("int")
    return out.withColumn("match_count", n).withColumn("product_id", F.when(n == 1, F.col("_pid"))) \
        .drop("_code", "_n", "_pid")


def tax_use(side: str) -> str:
    if side == "vendor":
        return "purchase"
    if side == "customer":
        return "sale"
    raise ValueError(f"unknown side {side!r}")


def taxes_by_rate(taxes: DataFrame, side: str, company_id: int | None = None) -> DataFrame:
    """(rate, tax_id, account_id): the lowest active tax of the side's use per rate."""
    cand = taxes.where(F.col("active") & (F.col("type_tax_use") == tax_use(side)))
    if company_id is not None:
        cand = cand.where(F.col("company_id") == F.lit(company_id))
    first = F.min(F.struct("tax_id", "account_id"))
    return cand.groupBy(F.col("rate").cast("decimal(9,4)").alias("rate")).agg(first.alias("t")).select(
        "rate", F.col("t.tax_id").alias("tax_id"), F.col("t.account_id").alias("account_id"))


def match_taxes(line_taxes: DataFrame, taxes: DataFrame, side: str = "vendor",
                company_id: int | None = None) -> DataFrame:
    """Add ``tax_id``, ``tax_account_id`` and ``matched`` to tax entries by
    signed percentage and use; the tax kind plays no part."""
    lookup = bounded_broadcast(taxes_by_rate(taxes, side, company_id).select(
        F.col("rate").alias("_rate"), "tax_id", F.col("account_id").alias("tax_account_id")))
    out = line_taxes.join(lookup, line_taxes["rate"] == F.col("_rate"), "left").drop("_rate")
    return out.withColumn("matched", F.col("tax_id").isNotNull())


def ledger_by_uuid(ledger: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """(uuid, invoice_id, number): the lowest ledger invoice per UUID; with
    ``among`` (a ``uuid`` column), only for the UUIDs that appear in it, so
    that only matching ledger rows are aggregated (the UUIDs are broadcast
    when their count is proven small)."""
    booked = ledger.where(F.col("uuid").isNotNull())
    if among is not None:
        booked = booked.join(bounded_broadcast(among.where(F.col("uuid").isNotNull()).select("uuid")),
                             "uuid", "left_semi")
    first = F.min(F.struct("invoice_id", "number"))
    return booked.groupBy("uuid").agg(first.alias("i")).select(
        "uuid", F.col("i.invoice_id").alias("invoice_id"), F.col("i.number").alias("number"))


def link_refunds(headers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Credit notes linked through their first related UUID to the ledger.

    Only the ledger is searched.  ``missing`` marks a note whose related
    UUID is booked nowhere.
    """
    notes = headers.where(F.col("type") == "in_refund")
    lookup = ledger_by_uuid(ledger, notes.select(F.col("related_uuid").alias("uuid"))).select(
        F.col("uuid").alias("_u"), F.col("invoice_id").alias("refund_of"), F.col("number").alias("origin"))
    out = notes.join(lookup, notes["related_uuid"] == F.col("_u"), "left").drop("_u")
    return out.withColumn("missing", F.col("related_uuid").isNotNull() & F.col("refund_of").isNull())


def product_candidates(lines: DataFrame, products: DataFrame, acting_company_id: int = 1,
                       code_only: bool = False) -> DataFrame:
    """Candidate products for unmatched lines: same SAT code or same code.

    The OR condition is written as two equi-joins and a distinct union, so no
    nested-loop join is needed.
    """
    unmatched = lines.where(F.col("product_id").isNull()).select(*LINE_KEY, "sat_code", "product_code")
    cand = products.where(F.col("active") & (F.col("company_id") == F.lit(acting_company_id)))
    by_code = unmatched.where(~is_blank(F.col("product_code"))).join(
        cand.where(~is_blank(F.col("code"))).select(F.col("code").alias("_k"), F.col("product_id").alias("candidate_id")),
        F.col("product_code") == F.col("_k"))
    parts = [by_code.select(*LINE_KEY, "candidate_id")]
    if not code_only:
        by_sat = unmatched.where(~is_blank(F.col("sat_code"))).join(
            cand.where(~is_blank(F.col("sat_code"))).select(
                F.col("sat_code").alias("_k"), F.col("product_id").alias("candidate_id")),
            F.col("sat_code") == F.col("_k"))
        parts.append(by_sat.select(*LINE_KEY, "candidate_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct().withColumnRenamed("candidate_id", "product_id")


__all__ = [
    "DOC_KEY", "company_by_own_partner", "partner_by_vat", "resolve_company", "resolve_partner",
    "resolve_delivery_address", "resolve_currency", "match_vendor_products",
    "match_customer_products", "match_taxes", "taxes_by_rate", "ledger_by_uuid", "link_refunds",
    "product_candidates", "code_prefix", "tax_use",
]
