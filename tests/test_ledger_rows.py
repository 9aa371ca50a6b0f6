"""Ledger lines, printed rows, reconciliation and preview edits, compared with
plain Python over the results they build on."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest

from cfdiflow.operators.reports import reconcile_documents
from cfdiflow.plans import ledger, vendor

LINE = ("upload_id", "member_name", "line_no")
CENT, MICRO = Decimal("0.01"), Decimal("0.000001")


def rows(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_vendor_lines(spark, data_dir, sample):
    folder = f"{data_dir}/{sample}"
    got = rows(vendor.build_vendor_lines(spark, folder), *LINE)
    pending = {k for k, r in rows(vendor.validate_vendor_documents(spark, folder), *LINE[:2]).items() if r["state"] == "pending"}
    accounts = {k: r for k, r in rows(vendor.assign_ledger_accounts(spark, folder), *LINE).items() if k[:2] in pending}
    companies = rows(vendor.resolve_company(spark, folder), *LINE[:2])
    partners = rows(vendor.resolve_partner(spark, folder), *LINE[:2])
    positions = {r["partner_id"]: r["position_id"] for r in table(spark, folder, "partners")}
    products = {r["product_id"]: r for r in table(spark, folder, "products")}
    matched = rows(vendor.match_vendor_products(spark, folder), *LINE)
    mapping = {}
    for r in sorted(table(spark, folder, "master_records"), key=lambda r: -r["record_id"]):
        if r["kind"] == "account_mapping" and r["active"] and r["account_id"] == 6000 and r["mapped_account_id"] is not None:
            mapping[r["position_id"]] = r["mapped_account_id"]
    expense = {}
    for r in table(spark, folder, "analytic_defaults"):
        for kind in ("product_id", "category_id"):
            key, value = (r["company_id"], kind, r[kind]), r["expense_analytic_id"]
            if r[kind] is not None and value is not None:
                expense[key] = min(value, expense.get(key, value))
    taxes = defaultdict(set)
    for r in vendor.match_taxes(spark, folder).collect():
        if r["tax_id"] is not None:
            taxes[tuple(r[k] for k in LINE)].add(r["tax_id"])
    assert got and set(got) == set(accounts)
    for key, r in got.items():
        own, company = accounts[key], companies[key[:2]]["company_id"]
        default = mapping.get(positions.get(partners[key[:2]]["partner_id"]), 6000)
        assert r["account_id"] == (own["account_id"] if own["source"] == "product" else default), key
        product = products.get(matched[key]["product_id"])
        assert (r["product_id"], r["uom_id"]) == ((product["product_id"], product["uom_id"]) if product else (None, None))
        by_product = expense.get((company, "product_id", r["product_id"]))
        by_category = expense.get((company, "category_id", product["category_id"])) if product else None
        assert r["analytic_id"] == (by_product if by_product is not None else by_category), key
        assert r["tax_ids"] == ",".join(map(str, sorted(taxes[key]))), key


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_printed_rows(spark, data_dir, sample):
    folder = f"{data_dir}/{sample}"
    want = defaultdict(list)
    untaxed, total = defaultdict(Decimal), defaultdict(Decimal)
    for r in ledger.report_lines(spark, folder).collect():
        want[r["invoice_id"]].append(((1, r["line_no"], 0), "line", r["description"], r["subtotal"]))
        untaxed[r["invoice_id"]] += r["subtotal"]
        total[r["invoice_id"]] += r["subtotal"]
    for r in ledger.report_line_taxes(spark, folder).collect():
        want[r["invoice_id"]].append(((1, r["line_no"], r["position"]), "tax", r["tax_code"], r["amount"]))
    for r in ledger.tax_group_totals(spark, folder).collect():
        want[r["invoice_id"]].append(((2, 0, r["position"]), "group", r["group_name"], r["amount"]))
        total[r["invoice_id"]] += r["amount"]
    names = rows(ledger.report_manifest(spark, folder), "invoice_id")
    links = rows(ledger.verification_links(spark, folder), "invoice_id")
    heads = rows(ledger.report_headers(spark, folder), "invoice_id")
    got = defaultdict(list)
    for r in ledger.print_invoices(spark, folder).orderBy("invoice_id", "row_no").collect():
        i = r["invoice_id"]
        got[i].append((r["section"], r["label"], r["amount"]))
        assert r["row_no"] == len(got[i])
        assert (r["file_name"], r["title"], r["role"]) == (names[i,]["file_name"], heads[i,]["title"], heads[i,]["role"])
        assert r["url"] == (links[i,]["url"] if (i,) in links else None)
        assert r["section"] != "total" or r["base"] == untaxed[i]
    assert set(got) == {i for i, in names}
    for i, printed in got.items():
        assert printed == [x[1:] for x in sorted(want[i], key=lambda x: x[0])] + [("total", None, total[i])], i


def test_reconciled_documents(spark):
    # Invoices, lines and documents made up for the test.
    invoices = spark.createDataFrame(
        [(1, "a", "MXN"), (2, "a", "USD"), (3, "b", "MXN"), (4, "lost", "MXN"), (5, "", "MXN"), (6, None, "MXN"), (7, "A", "MXN")],
        "invoice_id bigint, uuid string, currency_code string")
    lines = spark.createDataFrame(
        [(1, 1, Decimal("100.00"), [9]), (2, 1, Decimal("116.00"), []), (3, 1, Decimal("1.00"), None)],
        "invoice_id bigint, line_no int, subtotal decimal(18,2), tax_ids array<bigint>")
    taxes = spark.createDataFrame(
        [(9, "IVA", None, Decimal("16.0000"), ["IVA"], "Tasa", 1, "IVA", 1)],
        "tax_id bigint, name string, description string, rate decimal(9,4), tags array<string>, factor_type string, "
        "group_id bigint, group_name string, group_sequence int")
    docs = spark.createDataFrame(
        [(5, "", "a", "116.00", "MXN"), (6, "", "a", "1", "MXN"), (7, "x", "b", "2.00", "MXN"), (8, "", "new", "3", None), (9, "", None, "3", "MXN")],
        "upload_id bigint, member_name string, uuid string, total_text string, currency_code string")
    got = {(r["uuid"], r["invoice_id"]): (r["upload_id"], r["copies"], r["total_diff"], r["status"])
           for r in reconcile_documents(invoices, lines, taxes, docs).collect()}
    assert got == {
        ("a", 1): (5, 2, Decimal("0.00"), "agrees"), ("a", 2): (5, 2, Decimal("0.00"), "differs"),
        ("b", 3): (7, 1, Decimal("-1.00"), "differs"), ("lost", 4): (None, 0, None, "no_document"),
        ("A", 7): (None, 0, None, "no_document"), ("new", None): (8, 1, None, "not_booked")}
