"""Parsing invoice XML into documents, and reading headers, lines and taxes.

Parsing runs in the JVM with ``from_xml``: namespace prefixes are ignored,
attribute names match in any letter case (so 3.3 ``Total`` and 3.2 ``total``
read into one field), and values keep their surrounding spaces.  Text that is
not well-formed lands in ``_corrupt_record``.  The parsed table should be
staged once (see ``cfdiflow.session.stage``) before it is branched into
headers, lines and taxes, so that the XML is parsed a single time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cfdiflow.functions.money import DEC2, DEC6, RATE, round2
from cfdiflow.functions.text import blank_to_null, is_blank

DOC_KEY = ["upload_id", "member_name"]
LINE_KEY = DOC_KEY + ["line_no"]

_TAX_ENTRY = "struct<_Base: string, _Impuesto: string, _TipoFactor: string, _TasaOCuota: string, _Importe: string>"

# The parts of a CFDI that the jobs read; every attribute is text.
CFDI_DDL = f"""
_Version string, _Serie string, _Folio string, _Fecha string, _Moneda string,
_TipoCambio string, _SubTotal string, _Descuento string, _Total string,
_TipoDeComprobante string, _CondicionesDePago string, _MetodoPago string,
_FormaPago string, _formaDePago string, _LugarExpedicion string,
_NoCertificado string, _Sello string,
CfdiRelacionados struct<_TipoRelacion: string, CfdiRelacionado: array<struct<_UUID: string>>>,
Emisor struct<_Rfc: string, _Nombre: string, _RegimenFiscal: string>,
Receptor struct<_Rfc: string, _Nombre: string, _UsoCFDI: string>,
Conceptos struct<Concepto: array<struct<
  _ClaveProdServ: string, _NoIdentificacion: string, _ClaveUnidad: string,
  _Unidad: string, _Cantidad: string, _ValorUnitario: string, _Importe: string,
  _Descuento: string, _Descripcion: string,
  Impuestos: struct<
    Traslados: struct<Traslado: array<{_TAX_ENTRY}>>,
    Retenciones: struct<Retencion: array<{_TAX_ENTRY}>>>>>>,
Impuestos struct<_TotalImpuestosTrasladados: string, _TotalImpuestosRetenidos: string,
  Traslados: struct<Traslado: array<struct<
    _Impuesto: string, _TipoFactor: string, _TasaOCuota: string, _tasa: string, _Importe: string>>>,
  Retenciones: struct<Retencion: array<struct<_Impuesto: string, _Importe: string>>>>,
Complemento array<struct<TimbreFiscalDigital: struct<
  _UUID: string, _FechaTimbrado: string, _NoCertificadoSAT: string,
  _RfcProvCertif: string, _SelloSAT: string, _SelloCFD: string>>>,
_corrupt_record string
"""

XML_OPTIONS = {
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

_ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def decode_text(content: Column) -> Column:
    """Bytes to text: UTF-8 when valid (a leading byte-order mark dropped), else ISO-8859-1."""
    text = (F.when(F.is_valid_utf8(content), F.decode(content, "UTF-8"))
            .otherwise(F.decode(content, "ISO-8859-1")))
    return F.regexp_replace(text, "^\ufeff", "")


def iso_datetime(text: Column) -> Column:
    """An ISO date-time text as ``timestamp_ntz``; anything else gives null."""
    return F.when(text.rlike(_ISO_DATETIME), text.try_cast("timestamp_ntz"))


def well_ended(text: Column) -> Column:
    """Whether only white space, comments and processing instructions follow
    the end of the invoice element; the XML parser stops reading there."""
    rest = F.get(F.split(text, r"</(?:[\w.-]+:)?Comprobante\s*>", 2), F.lit(1))
    return F.coalesce(F.trim(rest) == "", F.lit(True)) | rest.rlike(r"(?s)^(?:\s++|<!--.*?-->|<\?.*?\?>)*+$")


def parse_documents(raw_docs: DataFrame) -> DataFrame:
    """Parse every document of the corpus into one row of extracted fields.

    Input: ``raw_documents`` (upload_id, member_name, member_index, batch_id,
    received_at, file_name, content).  Of the original bytes only digests are
    kept; ``cfdiflow.sources.uploads.document_files`` reads the bytes of single
    documents from their uploads.  A document is a parse error when it is
    not well-formed XML, lacks the issuer or receiver RFC, or has no ISO
    date-time; its fields are then null and it has no lines.
    """
    text = decode_text(F.col("content"))
    x = F.from_xml(text, CFDI_DDL, XML_OPTIONS)
    parsed = raw_docs.select(
        "upload_id", "member_name", "member_index", "batch_id", "received_at", "file_name",
        "content", x.alias("x"), well_ended(text).alias("_ended"))
    ok = (F.col("x._corrupt_record").isNull() & F.col("_ended")
          & ~is_blank(F.col("x.Emisor._Rfc")) & ~is_blank(F.col("x.Receptor._Rfc"))
          & iso_datetime(F.col("x._Fecha")).isNotNull())
    parsed = parsed.withColumn("parse_error", ~F.coalesce(ok, F.lit(False)))
    parsed = parsed.withColumn("x", F.when(~F.col("parse_error"), F.col("x")))

    stamps = F.filter(F.coalesce(F.col("x.Complemento"), F.array()),
                      lambda c: c["TimbreFiscalDigital"].isNotNull())
    stamp = F.get(stamps, 0)["TimbreFiscalDigital"]
    type_raw = F.col("x._TipoDeComprobante")
    concepts = F.coalesce(F.col("x.Conceptos.Concepto"), F.array())

    def taxes(entries: Column) -> Column:
        return F.transform(F.coalesce(entries, F.array()), lambda t: F.struct(
            t["_Impuesto"].alias("tax_kind"), t["_TipoFactor"].alias("factor_type"),
            t["_TasaOCuota"].alias("rate"), t["_Importe"].alias("amount")))

    lines = F.transform(concepts, lambda c: F.struct(
        c["_ClaveProdServ"].alias("sat_code"), c["_NoIdentificacion"].alias("product_code"),
        c["_ClaveUnidad"].alias("uom_code"), c["_Unidad"].alias("unit"),
        c["_Cantidad"].alias("quantity"), c["_ValorUnitario"].alias("price_unit"),
        c["_Importe"].alias("amount"), c["_Descuento"].alias("discount"),
        c["_Descripcion"].alias("description"),
        taxes(c["Impuestos"]["Traslados"]["Traslado"]).alias("transfers"),
        taxes(c["Impuestos"]["Retenciones"]["Retencion"]).alias("withholdings"),
    ))
    doc_transfers = F.transform(
        F.coalesce(F.col("x.Impuestos.Traslados.Traslado"), F.array()), lambda t: F.struct(
            t["_Impuesto"].alias("tax_kind"), t["_TipoFactor"].alias("factor_type"),
            t["_TasaOCuota"].alias("rate"), t["_tasa"].alias("tasa"), t["_Importe"].alias("amount")))
    related = F.transform(F.coalesce(F.col("x.CfdiRelacionados.CfdiRelacionado"), F.array()),
                          lambda r: r["_UUID"])

    return parsed.select(
        "upload_id", "member_name", "member_index", "batch_id", "received_at", "file_name",
        F.length("content").alias("content_bytes"), F.md5("content").alias("content_md5"),
        F.sha1("content").alias("content_sha1"), "parse_error",
        F.col("x._Version").alias("version"),
        F.col("x._Serie").alias("serie"),
        F.col("x._Folio").alias("folio"),
        iso_datetime(F.col("x._Fecha")).alias("issued_at"),
        type_raw.alias("type_raw"),
        F.upper(F.substring(type_raw, 1, 1)).alias("doc_type"),
        F.col("x._Moneda").alias("currency_code"),
        F.col("x._TipoCambio").alias("exchange_rate_text"),
        F.col("x._SubTotal").alias("subtotal_text"),
        F.col("x._Descuento").alias("discount_text"),
        F.col("x._Total").alias("total_text"),
        F.col("x.Impuestos._TotalImpuestosTrasladados").alias("tax_text"),
        F.col("x.Impuestos._TotalImpuestosRetenidos").alias("withheld_text"),
        F.col("x._CondicionesDePago").alias("term_name"),
        F.col("x._MetodoPago").alias("payment_policy"),
        F.coalesce(F.col("x._FormaPago"), F.col("x._formaDePago")).alias("payment_method"),
        F.col("x._LugarExpedicion").alias("place"),
        F.col("x._NoCertificado").alias("certificate_number"),
        F.col("x._Sello").alias("seal"),
        F.col("x.Emisor._Rfc").alias("issuer_rfc"),
        F.col("x.Emisor._Nombre").alias("issuer_name"),
        F.col("x.Emisor._RegimenFiscal").alias("issuer_regime"),
        F.col("x.Receptor._Rfc").alias("receiver_rfc"),
        F.col("x.Receptor._Nombre").alias("receiver_name"),
        F.col("x.Receptor._UsoCFDI").alias("usage"),
        related.alias("related_uuids"),
        blank_to_null(stamp["_UUID"]).alias("uuid"),
        stamp["_FechaTimbrado"].alias("stamped_at_text"),
        stamp["_NoCertificadoSAT"].alias("sat_certificate_number"),
        stamp["_SelloSAT"].alias("sat_seal"),
        stamp["_RfcProvCertif"].alias("pac_rfc"),
        F.when(F.col("parse_error"), F.array()).otherwise(lines).alias("lines"),
        F.when(F.col("parse_error"), F.array()).otherwise(doc_transfers).alias("doc_transfers"),
    )


def documents_view(docs: DataFrame) -> DataFrame:
    """The parse result as reported: one row per document with its key facts."""
    return docs.select(
        "upload_id", "member_name", "batch_id", "version", "issuer_rfc", "receiver_rfc",
        "doc_type", "uuid", F.size("lines").cast("int").alias("line_count"), "parse_error")


def valid_documents(docs: DataFrame) -> DataFrame:
    return docs.where(~F.col("parse_error"))


def stamp_status(docs: DataFrame) -> DataFrame:
    """Whether each readable document carries a stamp; no seal is checked."""
    signed = F.col("uuid").isNotNull()
    return valid_documents(docs).select(
        "upload_id", "member_name", "uuid",
        F.when(signed, "signed").otherwise("to_sign").alias("pac_status"),
        F.when(signed, "valid").otherwise("none").alias("sat_status"),
        iso_datetime(F.col("stamped_at_text")).alias("stamped_at"),
    )


def _number_or_default(text: Column, default: int) -> Column:
    """Missing gives ``default``; present but unparseable gives null."""
    return F.when(text.isNull(), F.lit(default).cast(DEC6)).otherwise(text.try_cast(DEC6))


def vendor_type(doc_type: Column) -> Column:
    """Received document type: I → in_invoice, P → in_payment, other → in_refund."""
    letter = F.coalesce(blank_to_null(doc_type), F.lit("I"))
    return (F.when(letter == "I", "in_invoice").when(letter == "P", "in_payment")
            .otherwise("in_refund"))


def vendor_headers(docs: DataFrame) -> DataFrame:
    """Read each readable document as a received vendor bill.

    The company side is the receiver and the partner side the issuer.
    """
    name = F.when(is_blank(F.col("serie")), F.col("folio")) \
        .otherwise(F.concat(F.col("serie"), F.lit("/"), F.col("folio")))
    return valid_documents(docs).select(
        "upload_id", "member_name",
        name.alias("name"),
        vendor_type(F.col("doc_type")).alias("type"),
        "issued_at", "currency_code",
        _number_or_default(F.col("exchange_rate_text"), 1).alias("exchange_rate"),
        F.col("subtotal_text").try_cast(DEC6).alias("declared_subtotal"),
        _number_or_default(F.col("tax_text"), 0).alias("declared_tax"),
        F.col("total_text").try_cast(DEC6).alias("declared_total"),
        "usage", "issuer_rfc", "receiver_rfc", "uuid",
        F.get(F.col("related_uuids"), 0).alias("related_uuid"),
    )


def customer_headers(docs: DataFrame) -> DataFrame:
    """Read each readable document as an invoice one of our companies issued.

    The company side is the issuer and the partner side the receiver; the
    type is always ``out_invoice`` and the number is ``F-/`` + folio.
    """
    return valid_documents(docs).select(
        "upload_id", "member_name",
        F.col("folio").alias("name"),
        F.concat(F.lit("F-/"), F.col("folio")).alias("number"),
        F.lit("out_invoice").alias("type"),
        "issued_at", "currency_code",
        _number_or_default(F.col("exchange_rate_text"), 1).alias("exchange_rate"),
        _number_or_default(F.col("tax_text"), 0).alias("declared_tax"),
        F.col("total_text").try_cast(DEC6).alias("declared_total"),
        F.col("issuer_rfc").alias("company_rfc"),
        F.col("receiver_rfc").alias("partner_rfc"),
        "uuid",
    )


def _dec0(text: Column) -> Column:
    """Missing or unparseable numbers are 0."""
    return F.coalesce(text.try_cast(DEC6), F.lit(0).cast(DEC6))


def line_fields(line: Column) -> dict[str, Column]:
    """The values of one Concepto of ``lines``.

    The discount is a percentage, 100 × Descuento ÷ Importe when Importe > 0.
    """
    amount = _dec0(line["amount"])
    discount = F.when(amount > 0, F.round(F.try_divide(_dec0(line["discount"]), amount) * 100, 6)) \
        .otherwise(F.lit(0)).cast(DEC6)
    return {
        "uom_code": F.coalesce(blank_to_null(line["uom_code"]), blank_to_null(line["unit"])),
        "sat_code": blank_to_null(line["sat_code"]),
        "product_code": blank_to_null(line["product_code"]),
        "description": blank_to_null(line["description"]),
        "quantity": _dec0(line["quantity"]),
        "price_unit": _dec0(line["price_unit"]),
        "declared_amount": amount,
        "discount": discount,
    }


def explode_lines(docs: DataFrame) -> DataFrame:
    """One staged line per Concepto of every readable document."""
    exploded = valid_documents(docs).select(
        "upload_id", "member_name", F.posexplode("lines").alias("pos", "l"))
    return exploded.select(
        "upload_id", "member_name", (F.col("pos") + 1).cast("int").alias("line_no"),
        *[value.alias(name) for name, value in line_fields(F.col("l")).items()])


def line_tax_entries(line: Column, side: str = "vendor") -> Column:
    """The tax entries of one Concepto that have a rate, transfers first, as
    ``kind, rate, amount`` with the rate as a percentage.

    The customer side also lists withholdings, with rate and amount negated.
    """
    if side not in ("vendor", "customer"):
        raise ValueError(f"side must be 'vendor' or 'customer', not {side!r}")

    def entries(field: str, kind: str, sign: int) -> Column:
        rated = F.filter(line[field], lambda t: t["rate"].isNotNull())
        return F.transform(rated, lambda t: F.struct(
            F.lit(kind).alias("kind"),
            (t["rate"].try_cast("decimal(20,8)") * 100 * sign).cast(RATE).alias("rate"),
            (_dec0(t["amount"]) * sign).cast(DEC6).alias("amount")))

    if side == "customer":
        return F.concat(entries("transfers", "transfer", 1), entries("withholdings", "withholding", -1))
    return entries("transfers", "transfer", 1)


def explode_line_taxes(docs: DataFrame, side: str = "vendor") -> DataFrame:
    """Each line-level tax entry that has a rate, as a percentage.

    Only version 3.3 documents carry line taxes.  ``tax_no`` numbers a line's
    entries from 1, transfers first.
    """
    base = valid_documents(docs).where(F.col("version") == "3.3").select(
        "upload_id", "member_name", F.posexplode("lines").alias("pos", "l"))
    out = base.select(
        "upload_id", "member_name", (F.col("pos") + 1).cast("int").alias("line_no"),
        F.posexplode(line_tax_entries(F.col("l"), side)).alias("tpos", "t"))
    return out.select(
        "upload_id", "member_name", "line_no",
        (F.col("tpos") + 1).cast("int").alias("tax_no"),
        F.col("t.kind").alias("kind"), F.col("t.rate").alias("rate"), F.col("t.amount").alias("amount"))


def rated_transfers(entries: Column) -> Column:
    """Document-level transferred taxes as ``tax_no, tax_kind, rate, amount``,
    with the rate as a percentage; those without a rate are left out.

    ``TasaOCuota`` is a fraction; the 3.2 ``tasa`` is a percentage when above
    1 and a fraction otherwise.
    """
    def read(t: Column, i: Column) -> Column:
        tasa = t["tasa"].try_cast("decimal(20,8)")
        percent = F.coalesce(t["rate"].try_cast("decimal(20,8)") * 100, F.when(tasa > 1, tasa).otherwise(tasa * 100))
        return F.struct((i + 1).cast("int").alias("tax_no"), t["tax_kind"].alias("tax_kind"),
                        percent.cast(RATE).alias("rate"), _dec0(t["amount"]).alias("amount"))

    return F.filter(F.transform(entries, read), lambda t: t["rate"].isNotNull())


def document_transfers(docs: DataFrame) -> DataFrame:
    """One row per document-level transferred tax that has a rate."""
    rows = valid_documents(docs).select(*DOC_KEY, F.explode(rated_transfers(F.col("doc_transfers"))).alias("t"))
    return rows.select(*DOC_KEY, "t.tax_no", "t.tax_kind", "t.rate", "t.amount")


def split_line_identifiers(lines: DataFrame) -> DataFrame:
    """Recover the client's item number from a composite product code.

    Split on the literal ``{=}``: exactly two parts give the second, otherwise
    the first ('A{=}B' → 'B', 'A{=}B{=}C' → 'A').  Null stays null.
    """
    parts = F.split(F.col("product_code"), r"\{=\}", -1)
    client = F.when(F.col("product_code").isNull(), F.lit(None).cast("string")) \
        .when(F.size(parts) == 2, F.get(parts, 1)).otherwise(F.get(parts, 0))
    return lines.select(*LINE_KEY, "product_code", client.alias("client_item"))


def line_tax_totals(line_taxes: DataFrame) -> DataFrame:
    """Per line: the sum of its tax entry amounts."""
    return line_taxes.groupBy(*LINE_KEY).agg(F.sum("amount").alias("total_taxes"))


__all__ = [
    "CFDI_DDL", "DOC_KEY", "LINE_KEY", "parse_documents", "documents_view", "stamp_status",
    "vendor_headers", "customer_headers", "explode_lines", "explode_line_taxes",
    "document_transfers", "split_line_identifiers", "line_tax_totals", "decode_text",
    "valid_documents", "vendor_type", "round2", "DEC2",
]


def stated_version(text: Column) -> Column:
    """The version that the invoice element names, also in damaged documents."""
    found = F.regexp_extract(text, r"""(?is)<(?:[\w.-]+:)?Comprobante\b[^>]*?\sversion\s*=\s*["']([^"']*)""", 1)
    return F.when(found != "", found)


def validate_corpus_schema(raw_docs: DataFrame, schemas: str | dict[str, str]) -> DataFrame:
    """Mark each document valid or invalid against the XML schema of its version.

    ``schemas`` maps a version to the path of its schema file, which every
    executor must reach; a single path is for all documents.  Validation runs
    in the JVM, per document, while parsing.  Documents of a version without
    schema are invalid, as is text that is not well-formed XML.
    """
    def fits(path: str) -> Column:
        options = {"rowValidationXSDPath": path, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}
        return F.from_xml(F.col("_text"), "_Version string, _corrupt_record string", options)["_corrupt_record"].isNull()

    read = raw_docs.select("upload_id", "member_name", "batch_id", decode_text(F.col("content")).alias("_text"))
    valid = fits(schemas) if isinstance(schemas, str) else F.lit(False)
    for version, path in ({} if isinstance(schemas, str) else schemas).items():
        valid = F.when(F.col("version") == version, fits(path)).otherwise(valid)
    return read.withColumn("version", stated_version(F.col("_text"))).select(
        "upload_id", "member_name", "batch_id", "version", valid.alias("valid"))
