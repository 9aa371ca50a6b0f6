"""Rendered XML parses back to the values it was built from."""

from __future__ import annotations

import xml.etree.ElementTree as ET

from cfdiflow.plans import ledger


def _attrs(el):
    return {k: v for k, v in el.attrib.items()}


def test_legend_complements_round_trip(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = ledger.legend_complements(spark, folder).collect()
    want = {}
    for r in rows:
        want.setdefault(r["invoice_id"], []).append(
            (r["position"], r["disposicion_fiscal"], r["norma"], r["texto_leyenda"]))
    xml = {r["invoice_id"]: r["xml"] for r in ledger.render_legend_complements(spark, folder).collect()}
    assert set(xml) == set(want)
    for invoice_id, text in xml.items():
        root = ET.fromstring(text.replace("leyendasFisc:", ""))
        assert root.get("version") == "1.0"
        got = [(i, e.get("disposicionFiscal"), e.get("norma"), e.get("textoLeyenda"))
               for i, e in enumerate(root, 1)]
        assert got == sorted(want[invoice_id])


def test_trade_complements_round_trip(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    values = {(r["invoice_id"], r["line_no"]): r for r in ledger.value_export_invoices(spark, folder).collect()}
    totals = {r["invoice_id"]: r["total_usd"] for r in ledger.customs_totals(spark, folder).collect()}
    xml = {r["invoice_id"]: r["xml"] for r in ledger.render_trade_complements(spark, folder).collect()}
    assert set(xml) == set(totals)
    for invoice_id, text in xml.items():
        root = ET.fromstring(text.replace("cce11:", ""))
        assert root.get("Version") == "1.1"
        total = totals[invoice_id]
        assert root.get("TotalUSD") == (None if total is None else str(total))
        goods = root.find("Mercancias").findall("Mercancia")
        lines = sorted(k for k in values if k[0] == invoice_id)
        assert len(goods) == len(lines)
        for good, key in zip(goods, lines):
            v = values[key]
            assert good.get("ValorDolares") == (None if v["usd_value"] is None else str(v["usd_value"]))
            assert good.get("FraccionArancelaria") == v["tariff_code"]


def test_buyer_addendas_round_trip(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = {r["invoice_id"]: r for r in ledger.buyer_addendas(spark, folder).collect()}
    xml = {r["invoice_id"]: (r["addenda"], r["xml"]) for r in ledger.render_buyer_addendas(spark, folder).collect()}
    assert set(xml) == set(rows) and rows
    fields = {"Factura": {"Plant": "plant", "FisicalDoc": "fiscal_doc", "CompanyCode": "company_code",
                          "CompanyName": "company_name"},
              "Moneda": {"Currency": "currency"}, "Proveedor": {"SuppCode": "supp_code"},
              "Pur": {"PurchaseOrder": "purchase_order", "DeliveryNote": "delivery_note"}}
    for invoice_id, (addenda, text) in xml.items():
        r = rows[invoice_id]
        assert addenda == r["addenda"]
        root = ET.fromstring(text)
        assert root.tag == "Addenda"
        for child, attrs in fields.items():
            el = root.find(child)
            got = {} if el is None else _attrs(el)
            want = {a: r[c] for a, c in attrs.items() if r[c] is not None}
            assert got == want, (invoice_id, child)
