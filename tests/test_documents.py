from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cfdiflow.operators import documents as D
from cfdiflow.operators import matching as M
from cfdiflow.operators import pricing as P
from tests.helpers import WORKED_EXAMPLE, raw_docs, simple_invoice

TAXES_DDL = ("tax_id bigint, name string, description string, rate decimal(9,4), type_tax_use string, "
             "account_id bigint, group_id bigint, group_name string, group_sequence int, tags array<string>, "
             "factor_type string, company_id bigint, active boolean")


@pytest.fixture(scope="module")
def taxes(spark):
    rows = [
        (1, "IVA 16%", "IVA 16%", Decimal("16"), "purchase", 11, 1, "T", 0, ["IVA"], "Tasa", 1, True),
        (2, "IEPS 8%", "IEPS 8%", Decimal("8"), "purchase", 12, 2, "I", 10, ["IEPS"], "Tasa", 1, True),
        (3, "IVA 16%", "IVA 16%", Decimal("16"), "sale", 21, 1, "T", 0, ["IVA"], "Tasa", 1, True),
        (4, "IEPS 8%", "IEPS 8%", Decimal("8"), "sale", 22, 2, "I", 10, ["IEPS"], "Tasa", 1, True),
        (5, "Ret ISR", "Ret ISR 10%", Decimal("-10"), "sale", 23, 3, "R", 20, ["ISR"], "Tasa", 1, True),
        (6, "IVA 16% old", None, Decimal("16"), "purchase", 13, 1, "T", 0, ["IVA"], "Tasa", 1, False),
    ]
    return spark.createDataFrame(rows, TAXES_DDL)


@pytest.fixture(scope="module")
def worked_docs(spark):
    return D.parse_documents(raw_docs(spark, [(1, WORKED_EXAMPLE.encode("utf-8"))])).cache()


def test_worked_example_vendor_path(worked_docs, taxes):
    headers = D.vendor_headers(worked_docs).collect()[0]
    assert headers["name"] == "A/101"
    assert headers["type"] == "in_invoice"
    assert headers["uuid"] == "00000000-0000-4000-8000-000000000101"
    lines = D.explode_lines(worked_docs)
    assert [r["discount"] for r in lines.orderBy("line_no").collect()] == [Decimal("10"), Decimal("0")]
    entries = M.match_taxes(D.explode_line_taxes(worked_docs, "vendor"), taxes, "vendor")
    priced = P.price_lines(lines, entries).orderBy("line_no").collect()
    assert [r["subtotal"] for r in priced] == [Decimal("900.00"), Decimal("500.00")]
    assert [r["total_taxes"] for r in priced] == [Decimal("144.00"), Decimal("120.00")]
    priced_df = P.price_lines(lines, entries)
    tax_lines = P.vendor_tax_lines(worked_docs, priced_df, taxes, 1).orderBy("tax_no").collect()
    assert [(r["tax_id"], r["amount"], r["base"]) for r in tax_lines] == [
        (1, Decimal("224.000000"), Decimal("1400.00")), (2, Decimal("40.000000"), Decimal("1400.00"))]
    totals = P.staged_totals(D.vendor_headers(worked_docs), priced_df,
                             P.vendor_tax_lines(worked_docs, priced_df, taxes, 1)).collect()[0]
    assert (totals["amount_untaxed"], totals["amount_tax"], totals["amount_total"], totals["total_diff"]) == (
        Decimal("1400.00"), Decimal("264.00"), Decimal("1664.00"), Decimal("50.00"))


def test_worked_example_customer_path(worked_docs, taxes, spark):
    headers = D.customer_headers(worked_docs)
    assert headers.collect()[0]["number"] == "F-/101"
    lines = D.explode_lines(worked_docs)
    entries = M.match_taxes(D.explode_line_taxes(worked_docs, "customer"), taxes, "customer")
    priced = P.customer_line_amounts(lines, entries)
    rows = priced.orderBy("line_no").collect()
    assert [r["subtotal"] for r in rows] == [Decimal("1000.00"), Decimal("500.00")]
    assert [r["total_taxes"] for r in rows] == [Decimal("144.00"), Decimal("70.00")]
    subtotal = worked_docs.select(*D.DOC_KEY, F.col("subtotal_text").try_cast("decimal(18,6)").alias("declared_subtotal"))
    h = headers.join(subtotal, D.DOC_KEY)
    tl = P.customer_tax_lines(entries, h).orderBy("tax_id").collect()
    assert [(r["tax_id"], r["amount"], r["base"]) for r in tl] == [
        (3, Decimal("224.000000"), Decimal("1500.000000")), (4, Decimal("40.000000"), Decimal("1500.000000")),
        (5, Decimal("-50.000000"), Decimal("1500.000000"))]
    header_tax = h.select(*D.DOC_KEY, F.col("declared_tax").alias("header_tax"))
    totals = P.ledger_totals(h, priced, header_tax).collect()[0]
    assert (totals["amount_untaxed"], totals["amount_tax"], totals["amount_total"],
            totals["amount_total_signed"], totals["total_diff"]) == (
        Decimal("1500.00"), Decimal("264.00"), Decimal("1764.00"), Decimal("1714.00"), Decimal("150.00"))


def test_odd_documents(spark):
    # All documents below are made up for the test; several are deliberately broken.
    latin1 = simple_invoice(uuid="22222222-0000-4000-8000-000000000002").replace(
        'Folio="7"', 'Folio="Peña"').encode("iso-8859-1")
    v32 = ('<cfdi:Comprobante xmlns:cfdi="http://www.sat.gob.mx/cfd/3" version="3.2" folio="9" '
           'fecha="2018-01-02T03:04:05" tipoDeComprobante="ingreso" subTotal="5" total="5.80" Moneda="MXN">'
           '<cfdi:Emisor rfc="CCC010101CCC"/><cfdi:Receptor rfc="BBB020202BBB"/>'
           '<cfdi:Conceptos><cfdi:Concepto cantidad="1" valorUnitario="5" importe="5" noIdentificacion="X"/>'
           '</cfdi:Conceptos><cfdi:Impuestos totalImpuestosTrasladados="0.80"><cfdi:Traslados>'
           '<cfdi:Traslado impuesto="IVA" tasa="16.00" importe="0.80"/></cfdi:Traslados></cfdi:Impuestos>'
           '</cfdi:Comprobante>')
    two_blocks = simple_invoice(complement=(
        '<cfdi:Complemento><other/></cfdi:Complemento>'
        '<cfdi:Complemento><tfd:TimbreFiscalDigital UUID="33333333-0000-4000-8000-000000000003"/></cfdi:Complemento>'))
    docs = [
        (1, simple_invoice(prefix="c").encode()),
        (2, v32.encode()),
        (3, latin1),
        (4, simple_invoice(uuid=None).encode()),
        (5, two_blocks.encode()),
        (6, simple_invoice()[:120].encode()),
        (7, b""),
        (8, ("\ufeff" + simple_invoice(uuid="44444444-0000-4000-8000-000000000004")).encode("utf-8")),
        (9, simple_invoice(issuer="").encode()),
        (10, simple_invoice(fecha="05/03/2018").encode()),
        (11, simple_invoice(concepts='<cfdi:Concepto Cantidad="1" ValorUnitario="0" Importe="0" Descuento="1">'
                            '<cfdi:Impuestos><cfdi:Traslados><cfdi:Traslado Impuesto="002" TipoFactor="Exento"/>'
                            '</cfdi:Traslados></cfdi:Impuestos></cfdi:Concepto>').encode()),
    ]
    parsed = D.parse_documents(raw_docs(spark, docs)).cache()
    view = {r["upload_id"]: r for r in D.documents_view(parsed).collect()}
    assert not view[1]["parse_error"] and view[1]["issuer_rfc"] == "AAA010101AAA"
    assert view[2]["version"] == "3.2" and view[2]["doc_type"] == "I"
    assert not view[3]["parse_error"]
    assert view[4]["uuid"] is None
    assert view[5]["uuid"] == "33333333-0000-4000-8000-000000000003"
    assert view[6]["parse_error"] and view[6]["line_count"] == 0 and view[6]["version"] is None
    assert view[7]["parse_error"]
    assert not view[8]["parse_error"] and view[8]["uuid"].startswith("4444")
    assert view[9]["parse_error"]
    assert view[10]["parse_error"]
    headers = {r["upload_id"]: r for r in D.vendor_headers(parsed).collect()}
    assert headers[2]["type"] == "in_invoice"
    assert headers[3]["name"] == "Peña"
    assert headers[2]["declared_tax"] == Decimal("0.800000")
    transfers = D.document_transfers(parsed).where("upload_id = 2").collect()
    assert [r["rate"] for r in transfers] == [Decimal("16.0000")]
    lines = {(r["upload_id"], r["line_no"]): r for r in D.explode_lines(parsed).collect()}
    assert lines[(11, 1)]["discount"] == Decimal("0")
    assert D.explode_line_taxes(parsed, "vendor").where("upload_id = 11").count() == 0


def test_split_line_identifiers(spark):
    rows = [(1, "", i, code) for i, code in enumerate(["A{=}B", "A", "A{=}", "A{=}B{=}C", "{=}B", None], 1)]
    df = spark.createDataFrame(rows, "upload_id bigint, member_name string, line_no int, product_code string")
    out = [r["client_item"] for r in D.split_line_identifiers(df).orderBy("line_no").collect()]
    assert out == ["B", "A", "", "A", "B", None]


def test_corpus_schema_validation_marks_each_document(spark, tmp_path):
    from cfdiflow.operators.documents import validate_corpus_schema
    # A made-up schema and made-up documents: one valid, one missing a
    # required attribute, one not well-formed.
    xsd = tmp_path / "note.xsd"
    xsd.write_text("""<?xml version="1.0" encoding="UTF-8"?>
<xs:schema xmlns:xs="http://www.w3.org/2001/XMLSchema">
  <xs:element name="Note">
    <xs:complexType>
      <xs:sequence><xs:element name="Line" maxOccurs="unbounded" type="xs:string"/></xs:sequence>
      <xs:attribute name="Version" type="xs:string" use="required"/>
    </xs:complexType>
  </xs:element>
</xs:schema>""")
    docs = spark.createDataFrame([
        (1, "", "b1", b'<Note Version="1"><Line>a</Line><Line>b</Line></Note>'),
        (2, "", "b1", b'<Note><Line>a</Line></Note>'),
        (3, "x.xml", "b2", b'<Note Version="1"><Line>a</Line>'),
    ], "upload_id bigint, member_name string, batch_id string, content binary")
    got = {(r["upload_id"], r["member_name"]): r["valid"]
           for r in validate_corpus_schema(docs, str(xsd)).collect()}
    assert got == {(1, ""): True, (2, ""): False, (3, "x.xml"): False}
