"""The Spark jobs agree with a plain-Python reading of every uploaded file of
the samples: parsing, headers, lines and taxes, matching, verdicts, prices and
totals, imports (batch and stream), duplicates, refunds, resent copies,
reconciliation, links and archives."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest
from tests import bruteforce


def _q6(v):
    return None if v is None else v.quantize(Decimal("0.000001"))


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_vendor_import_matches_plain_import(spark, data_dir, sample, tmp_path):
    from cfdiflow.plans import imports
    folder = f"{data_dir}/{sample}"
    tables = {name: [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]
              for name in ("partners", "companies", "products", "currencies", "taxes", "ledger_invoices")}
    uploads = spark.read.parquet(f"{folder}/cfdi_uploads.parquet").collect()
    docs = {(u, m): bruteforce.parse(c) for u, m, c in bruteforce.documents(uploads)}
    want = bruteforce.vendor_import(docs, tables)
    got = {}
    for r in imports.import_vendor_bills(spark, folder, str(tmp_path / "ledger")).collect():
        amounts = None if r["state"] != "done" else (r["amount_untaxed"], r["amount_tax"], r["amount_total"])
        got[(r["upload_id"], r["member_name"])] = (r["state"], r["error_code"], amounts)
    assert set(got) == set(want)
    diffs = {k: (got[k], want[k]) for k in want if got[k] != want[k]}
    assert not diffs, list(diffs.items())[:5]


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_customer_import_matches_plain_import(spark, data_dir, sample, tmp_path):
    from cfdiflow.plans import imports
    folder = f"{data_dir}/{sample}"
    tables = {name: [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]
              for name in ("partners", "products", "taxes")}
    uploads = spark.read.parquet(f"{folder}/cfdi_uploads.parquet").collect()
    docs = {(u, m): bruteforce.parse(c) for u, m, c in bruteforce.documents(uploads)}
    want = bruteforce.customer_import(docs, tables)
    got = {}
    for r in imports.import_customer_invoices(spark, folder, str(tmp_path / "ledger")).collect():
        amounts = None if r["state"] != "done" else (
            r["amount_untaxed"], r["amount_tax"], r["amount_total"], r["amount_total_signed"])
        got[(r["upload_id"], r["member_name"])] = (r["state"], r["error_code"], amounts)
    assert set(got) == set(want)
    diffs = {k: (got[k], want[k]) for k in want if got[k] != want[k]}
    assert not diffs, list(diffs.items())[:5]


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_refund_links_match_plain_lookup(spark, data_dir, sample):
    from cfdiflow.plans import vendor
    folder = f"{data_dir}/{sample}"
    uploads = spark.read.parquet(f"{folder}/cfdi_uploads.parquet").collect()
    docs = {(u, m): bruteforce.parse(c) for u, m, c in bruteforce.documents(uploads)}
    first = {}
    for r in spark.read.parquet(f"{folder}/ledger_invoices.parquet").collect():
        if r["uuid"] is not None and (r["uuid"] not in first or r["invoice_id"] < first[r["uuid"]][0]):
            first[r["uuid"]] = (r["invoice_id"], r["number"])
    want = {}
    for key, d in docs.items():
        if d["parse_error"] or d["header"]["type"] != "in_refund":
            continue
        related = d["header"]["related_uuid"]
        refund_of, origin = first.get(related, (None, None))
        want[key] = (related, refund_of, origin, related is not None and refund_of is None)
    got = {(r["upload_id"], r["member_name"]): (r["related_uuid"], r["refund_of"], r["origin"], r["missing"])
           for r in vendor.link_refunds(spark, folder).collect()}
    assert got == want
    assert any(v[1] is not None for v in want.values()) or sample == "sf0.001"


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_vendor_verdicts_and_batch_counts_match_plain_checks(spark, data_dir, sample):
    from cfdiflow.plans import vendor
    folder = f"{data_dir}/{sample}"
    tables = {name: [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]
              for name in ("partners", "companies", "products", "currencies", "taxes", "ledger_invoices")}
    uploads = spark.read.parquet(f"{folder}/cfdi_uploads.parquet").collect()
    batch_of = {u["upload_id"]: u["batch_id"] for u in uploads}
    docs = {(u, m): bruteforce.parse(c) for u, m, c in bruteforce.documents(uploads)}
    verdicts = bruteforce.vendor_verdicts(docs, tables)
    want = {k: (batch_of[k[0]], v[0], v[1]) for k, v in verdicts.items()}
    got = {(r["upload_id"], r["member_name"]): (r["batch_id"], r["state"], r["error_code"])
           for r in vendor.validate_vendor_documents(spark, folder).collect()}
    assert got == want
    assert {v[2] for v in want.values()} >= {None, "ParseError", "InvalidProductLinesError"}

    counts = {}
    for batch, state, _ in want.values():
        files, errors, valid = counts.get(batch, (0, 0, 0))
        counts[batch] = (files + 1, errors + (state == "error"), valid + (state in ("pending", "skipped")))
    want_batches = {b: (f, e, v, v > 0) for b, (f, e, v) in counts.items()}
    got_batches = {r["batch_id"]: (r["files"], r["errors"], r["valid"], r["can_import"])
                   for r in vendor.batch_summary(spark, folder).collect()}
    assert got_batches == want_batches


def _client_item(code):
    if code is None:
        return None
    parts = code.split("{=}")
    return parts[1] if len(parts) == 2 else parts[0]


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_missing_master_data_matches_plain_grouping(spark, data_dir, sample):
    from cfdiflow.plans import vendor
    folder = f"{data_dir}/{sample}"
    tables = {name: [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]
              for name in ("partners", "companies", "products", "currencies", "taxes", "ledger_invoices")}
    uploads = spark.read.parquet(f"{folder}/cfdi_uploads.parquet").collect()
    docs = {(u, m): bruteforce.parse(c) for u, m, c in bruteforce.documents(uploads)}
    verdicts = bruteforce.vendor_verdicts(docs, tables)
    matches = bruteforce.vendor_line_matches(docs, tables)
    partners, products = {}, {}
    for key in sorted(k for k, v in verdicts.items() if v[1] == "MissingPartnerError"):
        rfc = docs[key]["issuer_rfc"]
        name, keys = partners.setdefault(rfc, (docs[key]["issuer_name"], set()))
        keys.add(key)
    for key in sorted(k for k, v in verdicts.items() if v[1] == "InvalidProductLinesError"):
        for n, line in enumerate(docs[key]["lines"], 1):
            if matches[(*key, n)][0] is not None:
                continue
            group = (line["product_code"], line["sat_code"])
            first, keys = products.setdefault(group, ((line["description"], _q6(line["price_unit"])), set()))
            keys.add(key)
    want = {("partner", None, None, rfc): (name, None, len(keys)) for rfc, (name, keys) in partners.items()}
    want.update({("product", code, sat, None): (first[0], first[1], len(keys))
                 for (code, sat), (first, keys) in products.items()})
    got = {(r["kind"], r["code"], r["sat_code"], r["rfc"]): (r["name"], r["price"], r["documents"])
           for r in vendor.missing_master_data(spark, folder).collect()}
    assert got == want
    assert any(k[0] == "product" for k in want)


def _r2(v):
    return v.quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_tax_matches_prices_and_totals_match_plain_arithmetic(spark, data_dir, sample):
    from cfdiflow.plans import vendor
    folder = f"{data_dir}/{sample}"
    taxes = [r.asDict() for r in spark.read.parquet(f"{folder}/taxes.parquet").collect()]
    uploads = spark.read.parquet(f"{folder}/cfdi_uploads.parquet").collect()
    docs = {(u, m): bruteforce.parse(c) for u, m, c in bruteforce.documents(uploads)}

    def lowest_tax(rate, use, company=None):
        ids = [t["tax_id"] for t in taxes if t["active"] and t["type_tax_use"] == use and t["rate"] == rate
               and (company is None or t["company_id"] == company)]
        return min(ids) if ids else None

    for side, use in (("vendor", "purchase"), ("customer", "sale")):
        want = {}
        for (u, m), d in docs.items():
            if d["parse_error"] or d["version"] != "3.3":
                continue
            for n, entries in enumerate(d["taxes"], 1):
                chosen = [e for e in entries if side == "customer" or e["kind"] == "transfer"]
                for t, e in enumerate(chosen, 1):
                    tax_id = lowest_tax(e["rate"], use)
                    want[(u, m, n, t)] = (tax_id, tax_id is not None)
        got = {(r["upload_id"], r["member_name"], r["line_no"], r["tax_no"]): (r["tax_id"], r["matched"])
               for r in vendor.match_taxes(spark, folder, side=side).collect()}
        assert got == want, side

    want_lines, want_docs = {}, {}
    for (u, m), d in docs.items():
        if d["parse_error"]:
            continue
        untaxed = Decimal(0)
        for n, line in enumerate(d["lines"], 1):
            net = (line["price_unit"] * (1 - line["discount"] / 100)).quantize(Decimal("0.000001"), ROUND_HALF_UP)
            subtotal = _r2(line["quantity"] * net)
            entries = [e for e in d["taxes"][n - 1] if e["kind"] == "transfer"] if d["version"] == "3.3" else []
            matched = [e for e in entries if lowest_tax(e["rate"], "purchase") is not None]
            total = subtotal + sum((_r2(subtotal * e["rate"] / 100) for e in matched), Decimal(0))
            want_lines[(u, m, n)] = (net, subtotal, _r2(sum((e["amount"] for e in entries), Decimal(0))), total)
            untaxed += subtotal
        tax = Decimal(0)
        for pct, amount in d["transfers"]:
            if pct is not None and lowest_tax(pct.quantize(Decimal("0.0001"), ROUND_HALF_UP), "purchase", 1):
                tax += _r2(amount)
        declared = d["header"]["declared_total"]
        declared = None if declared is None else _r2(declared)
        want_docs[(u, m)] = (untaxed, tax, untaxed + tax, declared,
                             None if declared is None else untaxed + tax - declared)
    got_lines = {(r["upload_id"], r["member_name"], r["line_no"]): (r["net_price"], r["subtotal"], r["total_taxes"],
                                                                   r["total"])
                 for r in vendor.price_lines(spark, folder).collect()}
    assert got_lines == want_lines
    got_docs = {(r["upload_id"], r["member_name"]): (r["amount_untaxed"], r["amount_tax"], r["amount_total"],
                                                     r["declared_total"], r["total_diff"])
                for r in vendor.staged_totals(spark, folder).collect()}
    assert got_docs == want_docs


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_customer_lines_and_taxes_match_plain_reading(spark, data_dir, sample):
    from cfdiflow.plans import customer, vendor
    folder = f"{data_dir}/{sample}"
    products = [r.asDict() for r in spark.read.parquet(f"{folder}/products.parquet").collect()]
    taxes = [r.asDict() for r in spark.read.parquet(f"{folder}/taxes.parquet").collect()]
    uploads = spark.read.parquet(f"{folder}/cfdi_uploads.parquet").collect()
    docs = {(u, m): bruteforce.parse(c) for u, m, c in bruteforce.documents(uploads)}
    active = [p for p in products if p["active"]]

    def product_match(code):
        if code is None:
            return None, 0
        found = [p["product_id"] for p in active if p["code"] == code]
        if not found and "{=}" in code:
            prefix = code.split("{=}", 1)[0]
            found = [p["product_id"] for p in active if prefix != "" and p["code"] == prefix]
        return (found[0] if len(found) == 1 else None), len(found)

    def sale_tax(rate):
        ids = [t["tax_id"] for t in taxes if t["active"] and t["type_tax_use"] == "sale" and t["rate"] == rate]
        return min(ids) if ids else None

    account = {t["tax_id"]: t["account_id"] for t in taxes}
    want_matches, want_lines, want_taxes = {}, {}, {}
    for (u, m), d in docs.items():
        if d["parse_error"]:
            continue
        entries_by_line = d["taxes"] if d["version"] == "3.3" else [[] for _ in d["lines"]]
        for n, line in enumerate(d["lines"], 1):
            pid, count = product_match(line["product_code"])
            want_matches[(u, m, n)] = (pid, count)
            subtotal = _r2(line["declared_amount"])
            line_tax = _r2(sum((e["amount"] for e in entries_by_line[n - 1]), Decimal(0)))
            want_lines[(u, m, n)] = (pid, count, _client_item(line["product_code"]), Decimal("0.000000"),
                                     subtotal, line_tax, subtotal + line_tax)
            for e in entries_by_line[n - 1]:
                tax_id = sale_tax(e["rate"])
                if tax_id is None:
                    continue
                amount, base = want_taxes.get((u, m, tax_id), (Decimal(0), None))[:2]
                want_taxes[(u, m, tax_id)] = (amount + e["amount"], _q6(d["header"]["declared_subtotal"]))
    got_matches = {(r["upload_id"], r["member_name"], r["line_no"]): (r["product_id"], r["match_count"])
                   for r in vendor.match_customer_products(spark, folder).collect()}
    assert got_matches == want_matches
    got_lines = {(r["upload_id"], r["member_name"], r["line_no"]): (
        r["product_id"], r["match_count"], r["client_item"], r["discount"], r["subtotal"], r["total_taxes"], r["total"])
        for r in customer.customer_invoice_lines(spark, folder).collect()}
    assert got_lines == want_lines
    want_tax_rows = {k: (account[k[2]], _q6(v[0]), v[1], True) for k, v in want_taxes.items()}
    got_taxes = {(r["upload_id"], r["member_name"], r["tax_id"]): (r["account_id"], r["amount"], r["base"], r["manual"])
                 for r in customer.customer_tax_lines(spark, folder).collect()}
    assert got_taxes == want_tax_rows
    assert want_tax_rows and any(v[0] is not None for v in want_matches.values())


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_tax_reconciliation_matches_plain_grouping(spark, data_dir, sample):
    from cfdiflow.plans import vendor
    folder = f"{data_dir}/{sample}"
    tables = {name: [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]
              for name in ("partners", "companies", "products", "currencies", "taxes", "ledger_invoices")}
    uploads = spark.read.parquet(f"{folder}/cfdi_uploads.parquet").collect()
    docs = {(u, m): bruteforce.parse(c) for u, m, c in bruteforce.documents(uploads)}
    verdicts = bruteforce.vendor_verdicts(docs, tables)
    own = {c["partner_id"]: c["company_id"] for c in tables["companies"]}
    company_by_vat = {}
    for p in tables["partners"]:
        if p["partner_id"] in own and p["vat"]:
            company_by_vat[p["vat"]] = min(own[p["partner_id"]], company_by_vat.get(p["vat"], own[p["partner_id"]]))
    groups = {}
    for key, (state, _, amounts) in verdicts.items():
        if state != "pending":
            continue
        untaxed, tax, total = amounts
        d = docs[key]
        h = d["header"]
        month = d["issued_at"].date().replace(day=1)
        group = (company_by_vat[d["receiver_rfc"]], month, d["issuer_rfc"])
        declared_total = h["declared_total"]
        diff = None if declared_total is None else total - _r2(declared_total)
        n, dt, ct, dtot, ctot, mism = groups.get(group, (0, Decimal(0), Decimal(0), Decimal(0), Decimal(0), 0))
        groups[group] = (n + 1, dt + (h["declared_tax"] or 0), ct + tax, dtot + (declared_total or 0),
                         ctot + total, mism + (diff is not None and diff != 0))
    want = {g: (n, _r2(dt), _r2(ct), _r2(dtot), _r2(ctot), mism) for g, (n, dt, ct, dtot, ctot, mism) in groups.items()}
    got = {(r["company_id"], r["month"], r["issuer_rfc"]): (r["documents"], r["declared_tax"], r["computed_tax"],
                                                           r["declared_total"], r["computed_total"], r["mismatches"])
           for r in vendor.vendor_tax_reconciliation(spark, folder).collect()}
    assert got == want
    assert want


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_vendor_tax_lines_match_plain_reading(spark, data_dir, sample):
    from cfdiflow.plans import vendor
    folder = f"{data_dir}/{sample}"
    taxes = [r.asDict() for r in spark.read.parquet(f"{folder}/taxes.parquet").collect()]
    uploads = spark.read.parquet(f"{folder}/cfdi_uploads.parquet").collect()
    docs = {(u, m): bruteforce.parse(c) for u, m, c in bruteforce.documents(uploads)}
    purchase = [t for t in taxes if t["active"] and t["type_tax_use"] == "purchase" and t["company_id"] == 1]
    want = {}
    for (u, m), d in docs.items():
        if d["parse_error"]:
            continue
        base = sum((_r2(line["quantity"] * line["price_unit"] * (1 - line["discount"] / 100)) for line in d["lines"]),
                   Decimal(0))
        for n, (pct, amount) in enumerate(d["transfers"], 1):
            if pct is None:
                continue
            found = sorted((t["tax_id"], t["account_id"]) for t in purchase
                           if t["rate"] == pct.quantize(Decimal("0.0001"), ROUND_HALF_UP))
            if found:
                want[(u, m, n)] = (found[0][0], found[0][1], _q6(amount), base, True)
    got = {(r["upload_id"], r["member_name"], r["tax_no"]): (r["tax_id"], r["account_id"], r["amount"], r["base"],
                                                            r["manual"])
           for r in vendor.vendor_tax_lines(spark, folder).collect()}
    assert got == want
    assert want


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_header_resolution_matches_plain_lookups(spark, data_dir, sample):
    from cfdiflow.plans import vendor
    folder = f"{data_dir}/{sample}"
    partners = [r.asDict() for r in spark.read.parquet(f"{folder}/partners.parquet").collect()]
    companies = [r.asDict() for r in spark.read.parquet(f"{folder}/companies.parquet").collect()]
    currencies = [r.asDict() for r in spark.read.parquet(f"{folder}/currencies.parquet").collect()]
    uploads = spark.read.parquet(f"{folder}/cfdi_uploads.parquet").collect()
    docs = {k: d for k, d in ((((u, m), bruteforce.parse(c)) for u, m, c in bruteforce.documents(uploads)))
            if not d["parse_error"]}
    vat_of = {p["partner_id"]: p["vat"] for p in partners}

    def lowest(values):
        values = [v for v in values if v is not None]
        return min(values) if values else None

    def vendor_company(rfc):
        return lowest([c["company_id"] for c in companies if rfc and vat_of.get(c["partner_id"]) == rfc])

    def customer_company(rfc):
        found = sorted((p["partner_id"], p["company_id"]) for p in partners if p["active"] and rfc and p["vat"] == rfc)
        return found[0][1] if found else None

    def partner(rfc, acting=None):
        return lowest([p["partner_id"] for p in partners if p["active"] and rfc and p["vat"] == rfc
                       and (acting is None or p["company_id"] == acting)])

    def currency(code):
        if not code:
            return None, "missing"
        active = [c["currency_id"] for c in currencies if c["code"] == code and c["active"]]
        if active:
            return min(active), "ok"
        return None, "inactive" if any(c["code"] == code for c in currencies) else "unknown"

    checks = {
        ("company", "vendor"): ({k: (vendor_company(d["receiver_rfc"]),) for k, d in docs.items()},
                                vendor.resolve_company(spark, folder, "vendor"), ["company_id"]),
        ("company", "customer"): ({k: (customer_company(d["issuer_rfc"]),) for k, d in docs.items()},
                                  vendor.resolve_company(spark, folder, "customer"), ["company_id"]),
        ("partner", "vendor"): ({k: (partner(d["issuer_rfc"], 1),) for k, d in docs.items()},
                                vendor.resolve_partner(spark, folder, "vendor"), ["partner_id"]),
        ("partner", "customer"): ({k: (partner(d["receiver_rfc"]),) for k, d in docs.items()},
                                  vendor.resolve_partner(spark, folder, "customer"), ["partner_id"]),
        ("currency", ""): ({k: (d["header"]["currency_code"], *currency(d["header"]["currency_code"]))
                            for k, d in docs.items()},
                           vendor.resolve_currency(spark, folder), ["currency_code", "currency_id", "status"]),
    }
    for name, (want, df, cols) in checks.items():
        got = {(r["upload_id"], r["member_name"]): tuple(r[c] for c in cols) for r in df.collect()}
        assert got == want, name


def _form_encode(text):
    """application/x-www-form-urlencoded: letters, digits and .-*_ stay, space is '+'."""
    out = []
    for b in text.encode("utf-8"):
        ch = chr(b)
        if b < 128 and (ch.isalnum() or ch in ".-*_"):
            out.append(ch)
        elif ch == " ":
            out.append("+")
        else:
            out.append(f"%{b:02X}")
    return "".join(out)


def _source_documents(docs, invoices):
    first = {}
    for key in sorted(k for k, d in docs.items() if not d["parse_error"] and d["uuid"] is not None):
        first.setdefault(docs[key]["uuid"], key)
    return {r["invoice_id"]: (r, first[r["uuid"]]) for r in invoices if r["uuid"] is not None and r["uuid"] in first}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_links_archives_currencies_and_candidates_match_plain_reading(spark, data_dir, sample):
    from cfdiflow.plans import ledger, vendor
    folder = f"{data_dir}/{sample}"
    invoices = [r.asDict() for r in spark.read.parquet(f"{folder}/ledger_invoices.parquet").collect()]
    currencies = [r.asDict() for r in spark.read.parquet(f"{folder}/currencies.parquet").collect()]
    products = [r.asDict() for r in spark.read.parquet(f"{folder}/products.parquet").collect()]
    uploads = spark.read.parquet(f"{folder}/cfdi_uploads.parquet").collect()
    raw = {(u, m): c for u, m, c in bruteforce.documents(uploads)}
    docs = {k: bruteforce.parse(c) for k, c in raw.items()}
    sources = _source_documents(docs, invoices)

    want_links = {}
    for invoice_id, (inv, key) in sources.items():
        d = docs[key]
        fe = _form_encode((d["seal"] if d["seal"] is not None else "No identificado")[-8:]).replace("+", "%20")
        for code, ch in (("%2B", "+"), ("%3D", "="), ("%2F", "/")):
            fe = fe.replace(code, ch)
        want_links[invoice_id] = (
            "https://verificacfdi.facturaelectronica.sat.gob.mx/default.aspx?re=" + _form_encode(d["issuer_rfc"])
            + "&rr=" + _form_encode(d["receiver_rfc"]) + "&tt=" + _form_encode(d["total_text"] or "")
            + "&id=" + _form_encode(inv["uuid"]) + "&fe=" + fe)
    got_links = {r["invoice_id"]: r["url"] for r in ledger.verification_links(spark, folder).collect()}
    assert got_links == want_links
    assert want_links

    want_archives = {}
    for invoice_id, (inv, key) in sources.items():
        ref = inv["reference"] if inv["type"].startswith("in_") else inv["number"]
        name = f"{inv['journal_code'] or ''}-{ref or ''}-MX-Invoice-{(docs[key]['version'] or '').replace('.', '-')}.xml"
        want_archives[invoice_id] = (name.replace("/", ""), bytes(raw[key]))
    got_archives = {r["invoice_id"]: (r["name"], bytes(r["content"]))
                    for r in ledger.archive_sources(spark, folder).collect()}
    assert got_archives == want_archives

    used = {}
    for d in docs.values():
        if not d["parse_error"] and d["header"]["currency_code"]:
            used[d["header"]["currency_code"]] = used.get(d["header"]["currency_code"], 0) + 1
    want_currencies = {}
    for code, n in used.items():
        rows = sorted((c["currency_id"], c["active"]) for c in currencies if c["code"] == code)
        action = "unknown" if not rows else ("already_active" if rows[0][1] else "activated")
        want_currencies[code] = (rows[0][0] if rows else None, action, n)
    got_currencies = {r["code"]: (r["currency_id"], r["action"], r["documents"])
                      for r in vendor.enable_currencies(spark, folder).collect()}
    assert got_currencies == want_currencies

    tables = {"products": products}
    matches = bruteforce.vendor_line_matches(docs, tables)
    active = [p for p in products if p["active"] and p["company_id"] == 1]
    want_candidates = set()
    for (u, m, n), (pid, _) in matches.items():
        if pid is not None:
            continue
        line = docs[(u, m)]["lines"][n - 1]
        for p in active:
            if (line["sat_code"] is not None and p["sat_code"] == line["sat_code"]) or \
                    (line["product_code"] is not None and p["code"] == line["product_code"]):
                want_candidates.add((u, m, n, p["product_id"]))
    got_candidates = [(r["upload_id"], r["member_name"], r["line_no"], r["product_id"])
                      for r in vendor.product_candidates(spark, folder).collect()]
    assert len(got_candidates) == len(set(got_candidates))
    assert set(got_candidates) == want_candidates
    assert want_candidates


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_customer_verdicts_and_vendor_summary_match_plain_checks(spark, data_dir, sample):
    from cfdiflow.plans import customer, vendor
    folder = f"{data_dir}/{sample}"
    tables = {name: [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]
              for name in ("partners", "companies", "products", "currencies", "taxes", "ledger_invoices")}
    uploads = spark.read.parquet(f"{folder}/cfdi_uploads.parquet").collect()
    docs = {(u, m): bruteforce.parse(c) for u, m, c in bruteforce.documents(uploads)}

    outcomes = bruteforce.customer_import(docs, tables)
    want = {k: ("error", "ParseError") if d["parse_error"] else
            (("valid", None) if outcomes[k][0] == "done" else ("error", outcomes[k][1]))
            for k, d in docs.items()}
    got = {(r["upload_id"], r["member_name"]): (r["state"], r["error_code"])
           for r in customer.validate_customer_documents(spark, folder).collect()}
    assert got == want
    assert {v[0] for v in want.values()} == {"valid", "error"}

    summary = {}
    for key, (state, code, _) in bruteforce.vendor_verdicts(docs, tables).items():
        d = docs[key]
        currency = None if d["parse_error"] else d["header"]["currency_code"]
        total = Decimal(0) if d["parse_error"] else (d["header"]["declared_total"] or Decimal(0))
        n, s = summary.get((state, code, currency), (0, Decimal(0)))
        summary[(state, code, currency)] = (n + 1, s + total)
    want_summary = {k: (n, _r2(s)) for k, (n, s) in summary.items()}
    got_summary = {(r["state"], r["error_code"], r["currency_code"]): (r["documents"], r["declared_total"])
                   for r in vendor.vendor_verdict_summary(spark, folder).collect()}
    assert got_summary == want_summary


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_stream_import_matches_plain_import_in_arrival_order(spark, data_dir, sample, tmp_path):
    from cfdiflow.streaming import inbox
    folder = f"{data_dir}/{sample}"
    tables = {name: [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]
              for name in ("partners", "companies", "products", "currencies", "taxes", "ledger_invoices")}
    uploads = spark.read.parquet(f"{folder}/cfdi_uploads.parquet").collect()
    received = {u["upload_id"]: u["received_at"] for u in uploads}
    docs = {(u, m): bruteforce.parse(c) for u, m, c in bruteforce.documents(uploads)}
    want = bruteforce.vendor_import(docs, tables, order=lambda k: (received[k[0]], k[0], k[1]))
    want = {k: (v[0], v[1], None if v[2] is None else v[2][2]) for k, v in want.items()}
    got = {(r["upload_id"], r["member_name"]): (r["state"], r["error_code"],
                                                r["amount_total"] if r["state"] == "done" else None)
           for r in inbox.import_inbox_stream(spark, folder, str(tmp_path / "ledger")).collect()}
    assert got == want


def test_revalidation_after_adding_missing_vendors(spark, data_dir, tmp_path):
    import shutil

    import pyarrow as pa
    import pyarrow.parquet as pq

    from cfdiflow.plans import vendor
    source = f"{data_dir}/odd"
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("cfdi_uploads", "partners", "companies", "products", "currencies", "taxes", "ledger_invoices"):
        shutil.copyfile(f"{source}/{name}.parquet", folder / f"{name}.parquet")
    before = {(r["upload_id"], r["member_name"]): (r["state"], r["error_code"])
              for r in vendor.validate_vendor_documents(spark, source).collect()}
    staged_verdicts = vendor.validate_vendor_documents(spark, source)
    staged_lines = vendor.match_vendor_products(spark, source)

    uploads = spark.read.parquet(f"{source}/cfdi_uploads.parquet").collect()
    docs = {(u, m): bruteforce.parse(c) for u, m, c in bruteforce.documents(uploads)}
    missing = sorted({docs[k]["issuer_rfc"] for k, v in before.items() if v[1] == "MissingPartnerError"})
    assert missing
    partners = pq.read_table(folder / "partners.parquet")
    next_id = max(partners.column("partner_id").to_pylist()) + 1
    added = [{**{f: None for f in partners.schema.names}, "partner_id": next_id + i, "name": rfc, "vat": rfc,
              "company_id": 1, "active": True, "is_company": True, "is_trade": False, "address_type": "contact"}
             for i, rfc in enumerate(missing)]
    pq.write_table(pa.concat_tables([partners, pa.Table.from_pylist(added, schema=partners.schema)]),
                   folder / "partners.parquet")

    tables = {name: [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]
              for name in ("partners", "companies", "products", "currencies", "taxes", "ledger_invoices")}
    after = {k: v[:2] for k, v in bruteforce.vendor_verdicts(docs, tables).items()}
    got = {(r["upload_id"], r["member_name"]): (r["state"], r["error_code"], r["previous_state"],
                                                r["previous_error"], r["cleared"])
           for r in vendor.revalidate_staged(spark, str(folder), staged_verdicts, staged_lines).collect()}
    want = {k: (*after[k], *before[k], before[k][0] == "error" and after[k][0] != "error") for k in before}
    assert got == want
    changed = {k for k in before if before[k] != after[k]}
    assert changed and all(before[k][1] == "MissingPartnerError" for k in changed)


def test_stream_over_several_micro_batches_matches_plain_import(spark, data_dir, tmp_path):
    import os

    import pyarrow.parquet as pq

    from cfdiflow.streaming import inbox
    folder = f"{data_dir}/odd"
    table = pq.read_table(f"{folder}/cfdi_uploads.parquet").sort_by([("received_at", "ascending"),
                                                                     ("upload_id", "ascending")])
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    parts = 4
    size = -(-table.num_rows // parts)
    for i in range(parts):
        path = inbox_dir / f"uploads-{i}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_000_000 + i * 1000, 1_000_000 + i * 1000))
    ledger_path = str(tmp_path / "ledger")
    inbox.run_inbox(spark, folder, ledger_path, str(tmp_path / "checkpoint"), uploads_dir=str(inbox_dir),
                    max_files_per_trigger=1)
    assert len(spark.read.parquet(f"{ledger_path}/verdicts").select("stream_batch").distinct().collect()) == parts

    tables = {name: [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]
              for name in ("partners", "companies", "products", "currencies", "taxes", "ledger_invoices")}
    uploads = spark.read.parquet(f"{folder}/cfdi_uploads.parquet").collect()
    received = {u["upload_id"]: u["received_at"] for u in uploads}
    docs = {(u, m): bruteforce.parse(c) for u, m, c in bruteforce.documents(uploads)}
    want = bruteforce.vendor_import(docs, tables, order=lambda k: (received[k[0]], k[0], k[1]))
    want = {k: (v[0], v[1], None if v[2] is None else v[2][2]) for k, v in want.items()}
    got = {(r["upload_id"], r["member_name"]): (r["state"], r["error_code"],
                                                r["amount_total"] if r["state"] == "done" else None)
           for r in inbox.inbox_results(spark, ledger_path).collect()}
    assert got == want


def test_payment_terms_resolve_by_exact_name_lowest_id(spark, data_dir):
    from cfdiflow.plans import vendor
    folder = f"{data_dir}/odd"
    uploads = spark.read.parquet(f"{folder}/cfdi_uploads.parquet").collect()
    docs = {(u, m): bruteforce.parse(c) for u, m, c in bruteforce.documents(uploads)}
    names = sorted({r["term_name"] for r in vendor.resolve_payment_terms(spark, folder).collect()
                    if r["term_name"] is not None})
    assert names
    # A made-up table of configured terms: every name once, and the first
    # name again under a higher id, which must not win.
    terms_rows = [(i + 1, n) for i, n in enumerate(names)] + [(len(names) + 1, names[0])]
    terms = spark.createDataFrame(terms_rows, "term_id bigint, name string")
    lowest = {}
    for term_id, name in terms_rows:
        lowest[name] = min(term_id, lowest.get(name, term_id))
    got = {(r["upload_id"], r["member_name"]): (r["term_name"], r["term_id"], r["has_payment_term"])
           for r in vendor.resolve_payment_terms(spark, folder, terms).collect()}
    readable = {k for k, d in docs.items() if not d["parse_error"]}
    assert set(got) == readable
    for key, (name, term_id, has_term) in got.items():
        assert term_id == lowest.get(name), key
        assert has_term == (name is not None and name != ""), key


def test_sat_codes_checked_and_looked_up_in_a_made_up_catalog(spark, data_dir):
    import re

    from cfdiflow.plans import vendor
    folder = f"{data_dir}/odd"
    uploads = spark.read.parquet(f"{folder}/cfdi_uploads.parquet").collect()
    docs = {(u, m): bruteforce.parse(c) for u, m, c in bruteforce.documents(uploads)}
    lines = {(u, m, n): line["sat_code"] for (u, m), d in docs.items() if not d["parse_error"]
             for n, line in enumerate(d["lines"], 1)}
    codes = sorted({c for c in lines.values() if c is not None})
    assert codes
    # A made-up catalog: every other code, the first one twice (higher id loses).
    rows = [(i + 1, c, f"name {c}") for i, c in enumerate(codes[::2])] + [(len(codes) + 1, codes[0], "later")]
    catalog = spark.createDataFrame(rows, "sat_code_id bigint, code string, name string")
    entry = {}
    for sat_id, code, name in rows:
        if code not in entry or sat_id < entry[code][0]:
            entry[code] = (sat_id, name)
    want = {k: (c, c is not None and re.fullmatch(r"\d{8}", c, re.ASCII) is not None, *entry.get(c, (None, None)))
            for k, c in lines.items()}
    got = {(r["upload_id"], r["member_name"], r["line_no"]): (r["sat_code"], r["well_formed"], r["sat_code_id"],
                                                             r["sat_name"])
           for r in vendor.resolve_sat_codes(spark, folder, catalog).collect()}
    assert got == want


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_report_headers_follow_source_documents(spark, data_dir, sample):
    from cfdiflow.plans import ledger
    folder = f"{data_dir}/{sample}"
    invoices = [r.asDict() for r in spark.read.parquet(f"{folder}/ledger_invoices.parquet").collect()]
    uploads = spark.read.parquet(f"{folder}/cfdi_uploads.parquet").collect()
    docs = {(u, m): bruteforce.parse(c) for u, m, c in bruteforce.documents(uploads)}
    sources = _source_documents(docs, invoices)
    titles = {("out_invoice", "open"): "Invoice", ("out_invoice", "paid"): "Invoice",
              ("out_invoice", "draft"): "Draft Invoice", ("out_invoice", "cancel"): "Cancelled Invoice"}
    got = {r["invoice_id"]: r for r in ledger.report_headers(spark, folder).collect()}
    assert set(got) == {i["invoice_id"] for i in invoices}
    for inv in invoices:
        r = got[inv["invoice_id"]]
        if inv["type"] == "out_invoice":
            title = titles.get((inv["type"], inv["state"]))
        else:
            title = {"out_refund": "Credit Note", "in_refund": "Vendor Credit Note",
                     "in_invoice": "Vendor Bill"}.get(inv["type"])
        assert r["title"] == title, inv["invoice_id"]
        assert r["role"] == ("VENDOR" if inv["type"].startswith("in_") else "CLIENT")
        if inv["invoice_id"] in sources:
            d = docs[sources[inv["invoice_id"]][1]]
            assert r["seal"] == (d["seal"] if d["seal"] is not None else "No identificado")
            assert r["invoice_kind"] == ("I - Ingreso" if inv["type"] == "out_invoice" else "E - Egreso")
        else:
            assert r["seal"] is None and r["invoice_kind"] is None and r["usage_code"] is None
    assert sources
