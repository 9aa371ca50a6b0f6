"""Datasets behind printed invoices and XML complements.

Each job yields one row per invoice, line or line tax of a whole ledger.
Taxes and currencies are small fixed tables and are broadcast; ledger lines
and invoices join on their keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cfdiflow.functions.joins import bounded_broadcast
from cfdiflow.functions.money import DEC2, DEC6, money_text, round2
from cfdiflow.functions.ranking import group_row_number
from cfdiflow.functions.text import is_blank, strip_slashes
from cfdiflow.sources.uploads import document_files

# SAT tax codes by a tax's first tag.
TAX_CODES = {"ISR": "001", "IVA": "002", "IEPS": "003"}

# Labels of the 22 CFDI usage codes.
USAGE_LABELS = {
    "G01": "Acquisition of merchandise",
    "G02": "Returns, discounts or bonuses",
    "G03": "General expenses",
    "I01": "Constructions",
    "I02": "Office furniture and equipment investment",
    "I03": "Transportation equipment",
    "I04": "Computer equipment and accessories",
    "I05": "Dices, dies, molds, matrices and tooling",
    "I06": "Telephone communications",
    "I07": "Satellite communications",
    "I08": "Other machinery and equipment",
    "D01": "Medical, dental and hospital expenses.",
    "D02": "Medical expenses for disability",
    "D03": "Funeral expenses",
    "D04": "Donations",
    "D05": "Real interest effectively paid for mortgage loans (room house)",
    "D06": "Voluntary contributions to SAR",
    "D07": "Medical insurance premiums",
    "D08": "Mandatory School Transportation Expenses",
    "D09": "Deposits in savings accounts, premiums based on pension plans.",
    "D10": "Payments for educational services (Colegiatura)",
    "P01": "To define",
}

# Payment policy labels.
PAYMENT_POLICY_LABELS = {"PPD": "PPD - Partial or deferred payment", "PUE": "PUE - Single payment"}

# The tax authority's public verification page.
VERIFICATION_URL = "https://verificacfdi.facturaelectronica.sat.gob.mx/default.aspx"

NOT_IDENTIFIED = "No identificado"


def _literal_map(values: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in values.items() for x in kv])


def line_tax_entries(lines: DataFrame, taxes: DataFrame) -> DataFrame:
    """One row per ledger line and element of its ``tax_ids`` found in
    ``taxes``, with the element's 1-based position."""
    exploded = lines.select("invoice_id", "line_no", "subtotal",
                            F.posexplode("tax_ids").alias("_pos", "tax_id"))
    t = taxes.select(F.col("tax_id").alias("_tid"), "name", "description", "rate", "tags", "factor_type",
                     "group_id", "group_name", "group_sequence")
    return exploded.join(bounded_broadcast(t), F.col("tax_id") == F.col("_tid"), "inner") \
        .withColumn("position", (F.col("_pos") + 1).cast("int")).drop("_pos", "_tid")


def report_line_taxes(lines: DataFrame, taxes: DataFrame) -> DataFrame:
    """Each line tax as printed: transferred or withheld, SAT tax code, base,
    absolute rate and amount; exempt taxes have neither rate nor amount."""
    e = line_tax_entries(lines, taxes)
    exempt = F.col("factor_type") == "Exento"
    rate = F.col("rate") / F.lit(100)
    return e.select(
        "invoice_id", "line_no", "position", "tax_id",
        F.when(F.col("rate") >= 0, "transfer").otherwise("withholding").alias("kind"),
        F.try_element_at(_literal_map(TAX_CODES), F.get(F.col("tags"), 0)).alias("tax_code"),
        "factor_type",
        F.col("subtotal").cast(DEC2).alias("base"),
        F.when(~exempt | exempt.isNull(), F.round(F.abs(rate), 6)).cast(DEC6).alias("rate_abs"),
        F.when(~exempt | exempt.isNull(), F.round(F.abs(rate * F.col("subtotal")), 2)).cast(DEC2).alias("amount"))


def line_tax_amounts(lines: DataFrame, taxes: DataFrame) -> DataFrame:
    """:func:`line_tax_entries` with ``_amount``, each tax rounded to cents."""
    return line_tax_entries(lines, taxes).withColumn("_amount", round2(F.col("subtotal") * F.col("rate") / F.lit(100)))


def invoice_totals(lines: DataFrame, taxes: DataFrame) -> DataFrame:
    """``invoice_id, untaxed, total`` of every invoice with lines."""
    zero = F.lit(0).cast(DEC2)
    parts = lines.select("invoice_id", F.col("subtotal").alias("_net"), zero.alias("_tax")).unionByName(
        line_tax_amounts(lines, taxes).select("invoice_id", zero.alias("_net"), F.col("_amount").alias("_tax")))
    return parts.groupBy("invoice_id").agg(F.sum("_net").cast(DEC2).alias("untaxed"),
                                           F.sum(F.col("_net") + F.col("_tax")).cast(DEC2).alias("total"))


def tax_group_totals(invoices: DataFrame, lines: DataFrame, taxes: DataFrame,
                     currencies: DataFrame) -> DataFrame:
    """Line taxes summed per invoice and tax group, with money text.

    Amount per line tax is round(subtotal × rate/100, 2); groups are ranked
    by (sequence, id).  Text uses the symbol of the invoice's currency.
    """
    g = line_tax_amounts(lines, taxes).groupBy("invoice_id", "group_id").agg(
        F.min("group_name").alias("group_name"), F.min("group_sequence").alias("group_sequence"),
        F.sum("_amount").cast(DEC2).alias("amount"), F.sum("subtotal").cast(DEC2).alias("base"))
    g = g.withColumn("position", F.row_number().over(
        Window.partitionBy("invoice_id").orderBy("group_sequence", "group_id")).cast("int"))
    symbols = currencies.groupBy("code").agg(F.min(F.struct("currency_id", "symbol"))["symbol"].alias("_symbol"))
    inv = invoices.select(F.col("invoice_id").alias("_iid"), "currency_code")
    out = g.join(inv, F.col("invoice_id") == F.col("_iid"), "left") \
        .join(bounded_broadcast(symbols), F.col("currency_code") == F.col("code"), "left")
    return out.select("invoice_id", "group_id", "group_name", "position", "amount", "base",
                      money_text(F.col("_symbol"), F.col("amount")).alias("amount_text"),
                      money_text(F.col("_symbol"), F.col("base")).alias("base_text"))


def tax_labels(lines: DataFrame, taxes: DataFrame) -> DataFrame:
    """(invoice_id, line_no, tax_labels): each tax's description, else name,
    joined by ', ' in array order."""
    e = line_tax_entries(lines, taxes).withColumn(
        "_label", F.coalesce(F.when(F.col("description") != "", F.col("description")), F.col("name")))
    return e.groupBy("invoice_id", "line_no").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("position", "_label"))),
                                 lambda s: s["_label"]), ", ").alias("tax_labels"))


def described_lines(lines: DataFrame, products: DataFrame, taxes: DataFrame) -> DataFrame:
    """``lines`` with the product's SAT code, the labels of their taxes and,
    where they have no description, the product's name as one."""
    prod = products.select(F.col("product_id").alias("_pid"), F.col("name").alias("_pname"), "sat_code")
    described = F.when(is_blank("description"), F.col("_pname")).otherwise(F.col("description"))
    return lines.join(prod, F.col("product_id") == F.col("_pid"), "left") \
        .join(tax_labels(lines, taxes), ["invoice_id", "line_no"], "left") \
        .withColumn("description", described) \
        .withColumn("tax_labels", F.coalesce("tax_labels", F.lit(""))).drop("_pid", "_pname")


def report_lines(lines: DataFrame, products: DataFrame, taxes: DataFrame,
                 trade_values: DataFrame) -> DataFrame:
    """Printed line data; trade invoices add tariff, brand, model, serial and
    USD value.  ``trade_values`` are the customs values of every line."""
    tv = trade_values.select(F.col("invoice_id").alias("_tv_i"), F.col("line_no").alias("_tv_l"),
                             F.col("is_trade").alias("_trade"), F.col("tariff_code").alias("_tariff"),
                             F.col("brand").alias("_brand"), F.col("model").alias("_model"),
                             F.col("serial").alias("_serial"), F.col("usd_value").alias("_usd"))
    out = described_lines(lines, products, taxes) \
        .join(tv, (F.col("invoice_id") == F.col("_tv_i")) & (F.col("line_no") == F.col("_tv_l")), "left")
    trade = F.coalesce(F.col("_trade"), F.lit(False))
    return out.select(
        "invoice_id", "line_no", "description", "sat_code", "client_item",
        "quantity", "price_unit", "discount", "subtotal", "tax_labels",
        F.when(trade, F.col("_tariff")).alias("tariff_code"),
        F.when(trade, F.col("_brand")).alias("brand"),
        F.when(trade, F.col("_model")).alias("model"),
        F.when(trade, F.col("_serial")).alias("serial"),
        F.when(trade, F.col("_usd")).cast(DEC2).alias("usd_value"))


def source_documents(invoices: DataFrame, docs: DataFrame) -> DataFrame:
    """Ledger invoices joined to their source document: the readable document
    with the same stamp UUID (case-sensitive), lowest (upload_id, member_name)."""
    first = docs.where(F.col("uuid").isNotNull()).groupBy(F.col("uuid").alias("_duuid")).agg(
        F.min(F.struct("upload_id", "member_name")).alias("_doc"))
    linked = invoices.where(F.col("uuid").isNotNull()).join(first, F.col("uuid") == F.col("_duuid"), "inner")
    return linked.select(invoices["*"], F.col("_doc.upload_id").alias("doc_upload_id"),
                         F.col("_doc.member_name").alias("doc_member_name"))


def archive_sources(invoices: DataFrame, docs: DataFrame, uploads: DataFrame) -> DataFrame:
    """The archived original XML of each booked invoice with a source
    document: ``{journal}-{ref}-MX-Invoice-{version}.xml`` and its bytes.

    ``ref`` is the reference of vendor documents and the number of customer
    ones; dots of the version become dashes and every '/' is removed.
    """
    linked = source_documents(invoices, docs)
    meta = docs.select(F.col("upload_id").alias("_u"), F.col("member_name").alias("_m"), "version")
    files = document_files(uploads, linked.select(F.col("doc_upload_id").alias("upload_id"), F.col("doc_member_name").alias("member_name"))) \
        .withColumnsRenamed({"upload_id": "_fu", "member_name": "_fm"})
    out = linked.join(meta, (F.col("doc_upload_id") == F.col("_u")) & (F.col("doc_member_name") == F.col("_m")), "left") \
        .join(files, (F.col("doc_upload_id") == F.col("_fu")) & (F.col("doc_member_name") == F.col("_fm")), "left")
    ref = F.when(F.col("type").startswith("in_"), F.col("reference")).otherwise(F.col("number"))
    name = F.concat(F.coalesce(F.col("journal_code"), F.lit("")), F.lit("-"), F.coalesce(ref, F.lit("")),
                    F.lit("-MX-Invoice-"), F.coalesce(F.replace(F.col("version"), F.lit("."), F.lit("-")), F.lit("")),
                    F.lit(".xml"))
    return out.select("invoice_id", strip_slashes(name).alias("name"), "content")


def _seal_suffix(seal: Column) -> Column:
    """Last 8 characters of the seal, percent-encoded except '+', '=' and '/'."""
    tail = F.right(F.coalesce(seal, F.lit(NOT_IDENTIFIED)), F.lit(8))
    enc = F.replace(F.url_encode(tail), F.lit("+"), F.lit("%20"))
    for code, char in (("%2B", "+"), ("%3D", "="), ("%2F", "/")):
        enc = F.replace(enc, F.lit(code), F.lit(char))
    return enc


def verification_links(invoices: DataFrame, docs: DataFrame) -> DataFrame:
    """The verification URL of each stamped invoice with a source document."""
    linked = source_documents(invoices, docs).select("invoice_id", "uuid", "doc_upload_id", "doc_member_name")
    d = docs.select(F.col("upload_id").alias("_u"), F.col("member_name").alias("_m"),
                    "issuer_rfc", "receiver_rfc", "total_text", "seal")
    out = linked.join(d, (F.col("doc_upload_id") == F.col("_u")) & (F.col("doc_member_name") == F.col("_m")), "left")

    def enc(c: Column) -> Column:
        return F.url_encode(F.coalesce(c, F.lit("")))
    url = F.concat(F.lit(VERIFICATION_URL + "?re="), enc(F.col("issuer_rfc")), F.lit("&rr="), enc(F.col("receiver_rfc")),
                   F.lit("&tt="), enc(F.col("total_text")), F.lit("&id="), enc(F.col("uuid")),
                   F.lit("&fe="), _seal_suffix(F.col("seal")))
    return out.select("invoice_id", url.alias("url"))


def invoices_to_stamp(invoices: DataFrame) -> DataFrame:
    """Invoices that require an electronic document and have no XML yet."""
    return invoices.where(F.col("edi_required") & (F.col("xml_name").isNull() | (F.col("xml_name") == ""))) \
        .select("invoice_id", "type", "state", "number")


def report_manifest(invoices: DataFrame) -> DataFrame:
    """The printed file name of every invoice."""
    xml_pdf = F.when(F.lower(F.col("xml_name")).endswith(".xml"),
                     F.concat(F.expr("substring(xml_name, 1, char_length(xml_name) - 4)"), F.lit(".pdf"))) \
        .otherwise(F.concat(F.col("xml_name"), F.lit(".pdf")))
    numbered = F.concat(F.lit("INV"), strip_slashes(F.coalesce(F.col("number"), F.lit(""))), F.lit(".pdf"))
    name = F.when(F.col("edi_required") & F.col("xml_name").isNotNull(), xml_pdf) \
        .when(F.col("state").isin("open", "paid"), numbered)
    return invoices.select("invoice_id", name.alias("file_name"))


def legend_complements(invoices: DataFrame) -> DataFrame:
    """The fiscal legends of each invoice's legends complement, in order."""
    rows = invoices.select("invoice_id", F.posexplode("legends").alias("_pos", "l"))
    return rows.select(
        "invoice_id", (F.col("_pos") + 1).cast("int").alias("position"), F.lit("1.0").alias("version"),
        F.col("l.provision").alias("disposicion_fiscal"), F.col("l.rule").alias("norma"),
        F.col("l.text").alias("texto_leyenda"))


def legend_xml(legends: DataFrame) -> DataFrame:
    """``LeyendasFiscales`` XML per invoice; null attributes are left out."""
    grouped = legends.groupBy("invoice_id").agg(
        F.sort_array(F.collect_list(F.struct(
            "position", F.col("disposicion_fiscal").alias("_disposicionFiscal"),
            F.col("norma").alias("_norma"), F.col("texto_leyenda").alias("_textoLeyenda")))).alias("_l"))
    body = F.struct(F.lit("http://www.sat.gob.mx/leyendasFiscales").alias("_xmlns:leyendasFisc"), F.lit("1.0").alias("_version"), F.transform(
        F.col("_l"), lambda s: s.dropFields("position")).alias("leyendasFisc:Leyenda"))
    xml = F.to_xml(body, {"rowTag": "leyendasFisc:LeyendasFiscales", "validateName": "false", "indent": ""})
    return grouped.select("invoice_id", F.regexp_replace(xml, r"\s+$", "").alias("xml"))


def buyer_addendas(invoices: DataFrame, partners: DataFrame) -> DataFrame:
    """Buyer-addenda values of customer invoices whose partner, or else its
    parent, selects an addenda."""
    p = partners.select(F.col("partner_id").alias("_pid"), F.col("parent_id").alias("_parent"),
                        F.col("addenda").alias("_addenda"), "plant", "ref", "name")
    parent = partners.select(F.col("partner_id").alias("_ppid"), F.col("addenda").alias("_parent_addenda"))
    out = invoices.where(F.col("type").isin("out_invoice", "out_refund")) \
        .join(p, F.col("partner_id") == F.col("_pid"), "left") \
        .join(parent, F.col("_parent") == F.col("_ppid"), "left")
    addenda = F.coalesce(F.col("_addenda"), F.col("_parent_addenda"))
    return out.where(addenda.isNotNull()).select(
        "invoice_id", addenda.alias("addenda"), "plant", F.lit("I").alias("fiscal_doc"),
        F.col("ref").alias("company_code"), F.col("name").alias("company_name"),
        F.col("currency_code").alias("currency"), F.lit(None).cast("string").alias("supp_code"),
        "purchase_order", F.when(F.col("number").isNotNull(), strip_slashes(F.col("number"))).alias("delivery_note"))


def compose_line_identifiers(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Outgoing line identifier: product code, '{=}', client item number, cut
    to 100 characters."""
    prod = products.select(F.col("product_id").alias("_pid"), F.col("code").alias("_code"))
    out = lines.join(prod, F.col("product_id") == F.col("_pid"), "left")
    ident = F.concat(F.coalesce(F.col("_code"), F.lit("")), F.lit("{=}"), F.coalesce(F.col("client_item"), F.lit("")))
    return out.select("invoice_id", "line_no", F.substring(ident, 1, 100).alias("identifier"))


def title_and_role() -> tuple[Column, Column]:
    """What kind of document an invoice prints as, and whom it addresses."""
    title = (F.when((F.col("type") == "out_invoice") & F.col("state").isin("open", "paid"), "Invoice")
             .when((F.col("type") == "out_invoice") & (F.col("state") == "draft"), "Draft Invoice")
             .when((F.col("type") == "out_invoice") & (F.col("state") == "cancel"), "Cancelled Invoice")
             .when(F.col("type") == "out_refund", "Credit Note")
             .when(F.col("type") == "in_refund", "Vendor Credit Note")
             .when(F.col("type") == "in_invoice", "Vendor Bill"))
    role = F.when(F.col("type").isin("in_refund", "in_invoice"), "VENDOR") \
        .when(F.col("type").isin("out_refund", "out_invoice"), "CLIENT")
    return title.alias("title"), role.alias("role")


def report_headers(invoices: DataFrame, docs: DataFrame, partners: DataFrame) -> DataFrame:
    """Printed header data of every invoice.

    Title from type and state; VENDOR or CLIENT; with a source document
    (stamp UUID), the usage code and label, certificates and seals (default
    'No identificado'), dates with 'T' as a space, the document kind, payment
    fields and whether any line carries a discount.
    """
    linked = source_documents(invoices, docs).select("invoice_id", "doc_upload_id", "doc_member_name")
    d = docs.select(F.col("upload_id").alias("_u"), F.col("member_name").alias("_m"),
                    F.col("usage").alias("_usage"), F.col("certificate_number").alias("_cert"),
                    F.col("sat_certificate_number").alias("_sat_cert"), F.col("seal").alias("_seal"),
                    F.col("sat_seal").alias("_sat_seal"), F.col("stamped_at_text").alias("_stamped"),
                    F.col("payment_policy").alias("_policy"), F.col("currency_code").alias("_doc_currency"),
                    F.col("exchange_rate_text").alias("_rate"),
                    F.exists("lines", lambda l: F.coalesce(l["discount"].try_cast("decimal(18,6)"), F.lit(0)) > 0)
                    .alias("_has_discount"), F.col("issued_at").alias("_issued"))
    lang = partners.select(F.col("partner_id").alias("_pid"), F.col("lang").alias("partner_lang"))
    out = invoices.join(linked, "invoice_id", "left") \
        .join(d, (F.col("doc_upload_id") == F.col("_u")) & (F.col("doc_member_name") == F.col("_m")), "left") \
        .join(lang, F.col("partner_id") == F.col("_pid"), "left")
    stamped = F.col("doc_upload_id").isNotNull()
    kind = F.when(F.col("type") == "out_invoice", "I - Ingreso").otherwise("E - Egreso")

    def stamp(c: Column, default: str | None = None) -> Column:
        v = F.coalesce(c, F.lit(default)) if default is not None else c
        return F.when(stamped, v)
    return out.select(
        "invoice_id", *title_and_role(), "partner_lang",
        stamp(F.col("_usage")).alias("usage_code"),
        stamp(F.try_element_at(_literal_map(USAGE_LABELS), F.col("_usage"))).alias("usage_label"),
        stamp(F.col("_cert"), NOT_IDENTIFIED).alias("certificate_number"),
        stamp(F.col("_sat_cert"), NOT_IDENTIFIED).alias("sat_certificate_number"),
        stamp(F.col("_seal"), NOT_IDENTIFIED).alias("seal"),
        stamp(F.col("_sat_seal"), NOT_IDENTIFIED).alias("sat_seal"),
        stamp(F.replace(F.col("_issued").cast("string"), F.lit("T"), F.lit(" "))).alias("issued_at"),
        stamp(F.replace(F.col("_stamped"), F.lit("T"), F.lit(" "))).alias("stamped_at"),
        stamp(kind).alias("invoice_kind"),
        "payment_method_code",
        stamp(F.try_element_at(_literal_map(PAYMENT_POLICY_LABELS), F.col("_policy"))).alias("payment_policy_label"),
        F.col("currency_code"), stamp(F.col("_rate")).alias("exchange_rate"),
        F.coalesce(F.col("_has_discount"), F.lit(False)).alias("has_discount"))


def buyer_addenda_xml(addendas: DataFrame, root_tag: str = "Addenda") -> DataFrame:
    """The buyer addenda XML per invoice from ``buyer_addendas`` rows; the
    root tag (with its prefix) is the caller's.  Null values are left out."""
    body = F.struct(
        F.struct(F.col("plant").alias("_Plant"), F.col("fiscal_doc").alias("_FisicalDoc"),
                 F.col("company_code").alias("_CompanyCode"), F.col("company_name").alias("_CompanyName"))
        .alias("Factura"),
        F.struct(F.col("currency").alias("_Currency")).alias("Moneda"),
        F.struct(F.col("supp_code").alias("_SuppCode")).alias("Proveedor"),
        F.struct(F.col("purchase_order").alias("_PurchaseOrder"), F.col("delivery_note").alias("_DeliveryNote"))
        .alias("Pur"))
    xml = F.to_xml(body, {"rowTag": root_tag, "validateName": "false", "indent": ""})
    return addendas.select("invoice_id", "addenda", F.regexp_replace(xml, r"\s+$", "").alias("xml"))


def printed_rows(invoices: DataFrame, lines: DataFrame, products: DataFrame, taxes: DataFrame,
                 currencies: DataFrame, links: DataFrame) -> DataFrame:
    """Everything that a printed invoice shows, one numbered row after another.

    Each line is followed by its taxes; then come the totals per tax group and
    last the invoice's own total, which invoices without lines have too.
    ``links(invoice_id, url)`` are the verification links.
    """
    zero = F.lit(0).cast(DEC2)

    def section(name: str, order: int, line: str | None = None, position: str | None = None) -> list[Column]:
        return [F.lit(name).alias("section"), F.lit(order).alias("_section"),
                (F.col(line) if line else F.lit(0)).alias("_line"), (F.col(position) if position else F.lit(0)).alias("_position")]

    rows = described_lines(lines, products, taxes).select(
        "invoice_id", *section("line", 1, "line_no"), "line_no", F.col("description").alias("label"), "client_item",
        "quantity", "price_unit", "discount", "tax_labels", F.col("subtotal").alias("amount"))
    others = [
        report_line_taxes(lines, taxes).select(
            "invoice_id", *section("tax", 1, "line_no", "position"), "line_no", F.col("tax_code").alias("label"),
            "kind", "rate_abs", "base", "amount"),
        tax_group_totals(invoices, lines, taxes, currencies).select(
            "invoice_id", *section("group", 2, None, "position"), F.col("group_name").alias("label"), "base", "amount",
            "base_text", "amount_text"),
        invoices.select("invoice_id").join(invoice_totals(lines, taxes), "invoice_id", "left").select(
            "invoice_id", *section("total", 3), F.coalesce("untaxed", zero).alias("base"), F.coalesce("total", zero).alias("amount"))]
    for other in others:
        rows = rows.unionByName(other, allowMissingColumns=True)
    numbered = group_row_number(rows, ["invoice_id"], ["_section", "_line", "_position"])
    heads = invoices.select("invoice_id", *title_and_role()).join(report_manifest(invoices), "invoice_id") \
        .join(links, "invoice_id", "left")
    return numbered.join(heads, "invoice_id").select(
        "invoice_id", "row_no", "section", "file_name", "title", "role", "url", "line_no", "label", "client_item",
        "quantity", "price_unit", "discount", "tax_labels", "kind", "rate_abs", "base", "amount", "base_text", "amount_text")


def reconcile_documents(invoices: DataFrame, lines: DataFrame, taxes: DataFrame, docs: DataFrame) -> DataFrame:
    """Booked invoices against the documents with their stamp UUID.

    An invoice ``agrees`` with its document when totals and currencies are
    equal, else it ``differs``; invoices may have ``no_document``, documents may
    be ``not_booked``.  Of documents with one UUID the first by (upload_id,
    member_name) counts, and ``copies`` tells how many there are.
    """
    zero = F.lit(0).cast(DEC2)
    first = F.min(F.struct("upload_id", "member_name", round2(F.col("total_text").try_cast(DEC6)).alias("declared_total"),
                           F.col("currency_code").alias("_declared_currency")))
    received = docs.where(F.col("uuid").isNotNull()).groupBy("uuid").agg(first.alias("_doc"), F.count("*").alias("copies"))
    booked = invoices.where(~is_blank("uuid")).select("uuid", "invoice_id", "currency_code") \
        .join(invoice_totals(lines, taxes), "invoice_id", "left").withColumn("ledger_total", F.coalesce("total", zero))
    both = booked.join(received, "uuid", "full").select("*", "_doc.*").withColumn(
        "total_diff", (F.col("ledger_total") - F.col("declared_total")).cast(DEC2))
    agrees = (F.col("total_diff") == 0) & (F.col("currency_code") == F.col("_declared_currency"))
    status = F.when(F.col("upload_id").isNull(), "no_document").when(F.col("invoice_id").isNull(), "not_booked") \
        .when(agrees, "agrees").otherwise("differs")
    return both.select("uuid", "invoice_id", "upload_id", "member_name", F.coalesce("copies", F.lit(0)).alias("copies"),
                       "ledger_total", "declared_total", "total_diff", status.alias("status"))
