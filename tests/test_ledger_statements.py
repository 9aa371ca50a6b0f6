"""Journal entries, stamping batches and cleansed addresses, against plain
Python over the rows of the jobs that they build on."""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections import defaultdict
from decimal import Decimal

import pytest
from cfdiflow.plans import ledger

CENT = Decimal("0.01")


def by_key(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_stamping_batch_holds_back_invoices_with_problems(spark, data_dir, tmp_path, sample):
    folder, path = f"{data_dir}/{sample}", str(tmp_path / "batch")
    rows = {r["invoice_id"]: r for r in ledger.prepare_stamping_batch(spark, folder, path).collect()}
    assert rows.keys() == {r["invoice_id"] for r in ledger.invoices_to_stamp(spark, folder).collect()
                           if r["state"] in ("open", "paid")}
    problems, warnings = defaultdict(set), defaultdict(set)
    for r in ledger.audit_trade_invoices(spark, folder).collect():
        (problems if r["product_id"] is None else warnings)[r["invoice_id"]].add(r["rule"])
    receivers = by_key(ledger.foreign_receivers(spark, folder).collect(), "invoice_id")
    trade, legends = ({r["invoice_id"]: r["xml"] for r in job(spark, folder).collect()}
                      for job in (ledger.render_trade_complements, ledger.render_legend_complements))
    addendas = {r["invoice_id"]: r["addenda"] for r in ledger.buyer_addendas(spark, folder).collect()}
    for i, r in rows.items():
        assert r["problems"] == ",".join(sorted(problems[i])) and r["warnings"] == ",".join(sorted(warnings[i]))
        assert r["ready"] == (not problems[i])
        receiver = receivers.get((i,))
        assert (r["num_reg_id_trib"], r["residencia_fiscal"]) == (
            (receiver["num_reg_id_trib"], receiver["residencia_fiscal"]) if receiver else (None, None))
        assert r["trade_xml"] == (trade.get(i) if r["ready"] else None)
        assert (r["legend_xml"], r["addenda"]) == (legends.get(i), addendas.get(i))
        for text, tag in ((r["trade_xml"], "{http://www.sat.gob.mx/ComercioExterior11}ComercioExterior"),
                          (r["legend_xml"], "{http://www.sat.gob.mx/leyendasFiscales}LeyendasFiscales")):
            assert text is None or ET.fromstring(text).tag == tag
    held = {r["invoice_id"] for r in spark.read.parquet(f"{path}/held").collect()}
    assert held == {i for i in rows if problems[i]}
