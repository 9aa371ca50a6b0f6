"""A plain-Python reading of uploaded invoices, one file at a time, used to
check the Spark jobs on real samples.  Deliberately simple and slow."""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation


def documents(uploads):
    """(upload_id, member_name, bytes) for loose XML files and XML members."""
    for row in uploads:
        name = row["file_name"].lower()
        if name.endswith(".xml"):
            yield row["upload_id"], "", row["content"]
        elif name.endswith(".zip"):
            try:
                archive = zipfile.ZipFile(io.BytesIO(row["content"]))
                entries = archive.infolist()
            except Exception:
                continue
            for info in entries:
                if info.filename.lower().endswith(".xml") and not info.is_dir():
                    try:
                        yield row["upload_id"], info.filename, archive.read(info)
                    except Exception:
                        continue


def _text(content: bytes) -> str:
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        text = content.decode("iso-8859-1")
    return text[1:] if text.startswith("\ufeff") else text


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1].split(":")[-1]


def _attr(el, name):
    if el is None:
        return None
    for k, v in el.attrib.items():
        if _local(k).lower() == name.lower():
            return v
    return None


def _children(el, name):
    return [c for c in (el if el is not None else []) if _local(c.tag) == name]


def _child(el, name):
    found = _children(el, name)
    return found[0] if found else None


def _dec(text, default=None):
    try:
        return Decimal(text) if text is not None else default
    except InvalidOperation:
        return default


def iso_datetime(text):
    """An ISO date-time text as a datetime; anything else gives None."""
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?", text):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def parse(content: bytes):
    """The parse view of one document: a dict, or None fields on error."""
    try:
        root = ET.fromstring(re.sub(r"^<\?xml[^>]*\?>", "", _text(content).lstrip()))
    except ET.ParseError:
        return {"parse_error": True}
    issuer = _attr(_child(root, "Emisor"), "Rfc")
    receiver = _attr(_child(root, "Receptor"), "Rfc")
    fecha = _attr(root, "Fecha")
    if not issuer or not receiver or iso_datetime(fecha) is None:
        return {"parse_error": True}
    kind = _attr(root, "TipoDeComprobante")
    uuid = stamped_at = None
    for comp in _children(root, "Complemento"):
        stamp = _child(comp, "TimbreFiscalDigital")
        if stamp is not None:
            uuid = _attr(stamp, "UUID") or None
            stamped_at = iso_datetime(_attr(stamp, "FechaTimbrado"))
            break
    lines, taxes = [], []
    for concept in _children(_child(root, "Conceptos"), "Concepto"):
        entries = []
        impuestos = _child(concept, "Impuestos")
        for group, tax_kind, sign in (("Traslados", "transfer", 1), ("Retenciones", "withholding", -1)):
            tag = "Traslado" if tax_kind == "transfer" else "Retencion"
            for t in _children(_child(impuestos, group), tag):
                rate = _attr(t, "TasaOCuota")
                if rate is None:
                    continue
                entries.append({"kind": tax_kind,
                                "rate": (Decimal(rate) * 100 * sign).quantize(Decimal("0.0001"), ROUND_HALF_UP),
                                "amount": _dec(_attr(t, "Importe"), Decimal(0)) * sign})
        taxes.append(entries)
        amount = _dec(_attr(concept, "Importe"), Decimal(0))
        disc = _dec(_attr(concept, "Descuento"), Decimal(0))
        pct = (disc / amount * 100).quantize(Decimal("0.000001"), ROUND_HALF_UP) if amount > 0 else Decimal(0)

        def blank(v):
            return v if v not in (None, "") else None
        lines.append({
            "uom_code": blank(_attr(concept, "ClaveUnidad")) or blank(_attr(concept, "Unidad")),
            "sat_code": blank(_attr(concept, "ClaveProdServ")),
            "product_code": blank(_attr(concept, "NoIdentificacion")),
            "quantity": _dec(_attr(concept, "Cantidad"), Decimal(0)),
            "price_unit": _dec(_attr(concept, "ValorUnitario"), Decimal(0)),
            "declared_amount": amount, "discount": pct,
            "description": blank(_attr(concept, "Descripcion")),
        })
    related = [_attr(r, "UUID") for r in _children(_child(root, "CfdiRelacionados"), "CfdiRelacionado")]
    transfers = []
    for t in _children(_child(_child(root, "Impuestos"), "Traslados"), "Traslado"):
        frac, tasa = _dec(_attr(t, "TasaOCuota")), _dec(_attr(t, "tasa"))
        pct = frac * 100 if frac is not None else (None if tasa is None else (tasa if tasa > 1 else tasa * 100))
        transfers.append((pct, _dec(_attr(t, "Importe"), Decimal(0))))
    serie, folio = _attr(root, "Serie"), _attr(root, "Folio")
    letter = kind[:1].upper() if kind else "I"
    impuestos = _child(root, "Impuestos")
    tax_text = _attr(impuestos, "TotalImpuestosTrasladados")
    rate_text = _attr(root, "TipoCambio")
    header = {
        "name": folio if not serie else (None if folio is None else f"{serie}/{folio}"),
        "type": {"I": "in_invoice", "P": "in_payment"}.get(letter, "in_refund"),
        "currency_code": _attr(root, "Moneda"),
        "exchange_rate": Decimal(1) if rate_text is None else _dec(rate_text),
        "declared_subtotal": _dec(_attr(root, "SubTotal")),
        "declared_tax": Decimal(0) if tax_text is None else _dec(tax_text),
        "declared_total": _dec(_attr(root, "Total")),
    }
    header["related_uuid"] = related[0] if related else None
    return {"parse_error": False, "version": _attr(root, "Version"), "issuer_rfc": issuer,
            "receiver_rfc": receiver, "doc_type": kind[:1].upper() if kind is not None else None,
            "uuid": uuid, "stamped_at": stamped_at, "folio": folio, "issued_at": iso_datetime(fecha),
            "total_text": _attr(root, "Total"), "seal": _attr(root, "Sello"),
            "issuer_name": _attr(_child(root, "Emisor"), "Nombre"), "line_count": len(lines), "lines": lines, "taxes": taxes, "header": header,
            "transfers": transfers}


def _blank(v):
    return v is None or v == ""


def _r(v, places):
    return v.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def vendor_line_matches(docs, t, acting=1):
    """(product_id, match_count) per readable line key (upload, member, line_no)."""
    products = [p for p in t["products"] if p["active"] and p["company_id"] == acting]
    out = {}
    for (u, m), d in docs.items():
        if d["parse_error"]:
            continue
        for n, line in enumerate(d["lines"], 1):
            pc, sc = line["product_code"], line["sat_code"]
            if pc is None:
                found = []
            elif sc is not None:
                found = [p["product_id"] for p in products if p["code"] == pc and p["sat_code"] == sc]
            else:
                found = [p["product_id"] for p in products if p["code"] == pc]
            out[(u, m, n)] = (found[0] if len(found) == 1 else None, len(found))
    return out


def vendor_verdicts(docs, t, acting=1, allowed=(1, 2)):
    """Preview verdict (state, error_code, amounts) per document key.

    ``docs`` maps keys to ``parse`` results; ``t`` maps table names to lists
    of row dicts.
    """
    ledger_uuids = {r["uuid"] for r in t["ledger_invoices"] if r["uuid"] is not None}
    own = {c["partner_id"]: c["company_id"] for c in t["companies"]}
    company_by_vat = {}
    for p in t["partners"]:
        if p["partner_id"] in own and not _blank(p["vat"]):
            cid = own[p["partner_id"]]
            company_by_vat[p["vat"]] = min(cid, company_by_vat.get(p["vat"], cid))
    vendor_vats = {p["vat"] for p in t["partners"] if p["active"] and p["company_id"] == acting and not _blank(p["vat"])}
    active_codes = {c["code"] for c in t["currencies"] if c["active"]}
    products = [p for p in t["products"] if p["active"] and p["company_id"] == acting and not _blank(p["code"])]
    rates = {}
    for x in t["taxes"]:
        if x["active"] and x["type_tax_use"] == "purchase" and x["company_id"] == acting:
            rates.setdefault(x["rate"], []).append(x["tax_id"])

    def matches(line):
        pc, sc = line["product_code"], line["sat_code"]
        if pc is not None and sc is not None:
            return sum(1 for p in products if p["code"] == pc and not _blank(p["sat_code"]) and p["sat_code"] == sc)
        if pc is not None:
            return sum(1 for p in products if p["code"] == pc)
        return 0

    out = {}
    for key, d in docs.items():
        if d["parse_error"]:
            out[key] = ("error", "ParseError", None)
            continue
        h = d["header"]
        company = company_by_vat.get(d["receiver_rfc"])
        if h["type"] == "in_payment":
            verdict = ("skipped", "InvoiceNotProcessableError")
        elif h["type"] == "in_refund" and not _blank(h["related_uuid"]) and h["related_uuid"] not in ledger_uuids:
            verdict = ("error", "MissingRelatedUUIDError")
        elif d["uuid"] is not None and d["uuid"] in ledger_uuids:
            verdict = ("error", "DuplicateUUIDError")
        elif company is None:
            verdict = ("error", "MissingCompanyError")
        elif company not in set(allowed) | {acting}:
            verdict = ("error", "InvalidCompanyError")
        elif d["issuer_rfc"] not in vendor_vats:
            verdict = ("error", "MissingPartnerError")
        elif h["currency_code"] not in active_codes:
            verdict = ("error", "InvalidCurrencyError")
        elif any(matches(line) != 1 for line in d["lines"]):
            verdict = ("error", "InvalidProductLinesError")
        else:
            verdict = ("pending", None)
        untaxed = sum((_r(line["quantity"] * _r(line["price_unit"] * (100 - line["discount"]) / 100, 6), 2)
                       for line in d["lines"]), Decimal(0))
        tax = sum((_r(amount, 2) for pct, amount in d["transfers"]
                   if pct is not None and _r(pct, 4) in rates), Decimal(0))
        out[key] = verdict + ((untaxed, tax, untaxed + tax),)
    return out


def vendor_import(docs, t, acting=1, allowed=(1, 2), order=None):
    """Outcome of a vendor import per document key: pending documents are
    booked in ``order`` (a sort key of the document key; default the key
    itself) unless an earlier one of the run has their UUID."""
    out = vendor_verdicts(docs, t, acting, allowed)
    seen = set()
    for key in sorted((k for k, v in out.items() if v[0] == "pending"), key=order):
        uuid = docs[key]["uuid"]
        if not _blank(uuid) and uuid in seen:
            out[key] = ("error", "DuplicateUUIDError", None)
            continue
        if not _blank(uuid):
            seen.add(uuid)
        out[key] = ("done", None, out[key][2])
    return {k: (v[0], v[1], v[2] if v[0] == "done" else None) for k, v in out.items()}


def customer_import(docs, t, acting=1):
    """Outcome of an issued-invoice import per readable document key."""
    first_partner = {}
    for p in sorted(t["partners"], key=lambda p: p["partner_id"]):
        if p["active"] and not _blank(p["vat"]) and p["vat"] not in first_partner:
            first_partner[p["vat"]] = p
    sale = {}
    for x in sorted(t["taxes"], key=lambda x: x["tax_id"]):
        if x["active"] and x["type_tax_use"] == "sale":
            sale.setdefault(x["rate"], x["tax_id"])
    by_code = {}
    for p in t["products"]:
        if p["active"] and not _blank(p["code"]):
            by_code.setdefault(p["code"], []).append(p)

    def product(code):
        if code is None:
            return None
        found = by_code.get(code)
        if not found and "{=}" in code:
            head = code.split("{=}", 1)[0]
            found = by_code.get(head) if head else None
        return found[0] if found and len(found) == 1 else None

    out = {}
    for key, d in docs.items():
        if d["parse_error"]:
            continue
        h = d["header"]
        company_partner = first_partner.get(d["issuer_rfc"])
        taxes = d["taxes"] if d["version"] == "3.3" else [[] for _ in d["lines"]]
        missing = None
        for entries in taxes:
            for e in entries:
                if _r(e["rate"], 4) not in sale:
                    missing = missing or e["kind"]
        matched = [product(line["product_code"]) for line in d["lines"]]
        if company_partner is None or company_partner["company_id"] is None:
            verdict = "MissingCompanyError"
        elif company_partner["company_id"] != acting:
            verdict = "InvalidCompanyError"
        elif d["receiver_rfc"] not in first_partner:
            verdict = "MissingPartnerError"
        elif missing == "transfer":
            verdict = "MissingTaxError"
        elif missing == "withholding":
            verdict = "MissingRetentionError"
        elif any(m is None for m in matched):
            verdict = "InvalidProductLinesError"
        elif any(m["income_account_id"] is None for m in matched):
            verdict = "MissingAccountError"
        else:
            verdict = None
        if verdict is not None:
            out[key] = ("error", verdict, None)
            continue
        untaxed = sum((_r(line["declared_amount"], 2) for line in d["lines"]), Decimal(0))
        transfers = sum((e["amount"] for entries in taxes for e in entries if e["kind"] == "transfer"), Decimal(0))
        all_taxes = [sum((e["amount"] for e in entries), Decimal(0)) for entries in taxes]
        header_tax = h["declared_tax"] or Decimal(0)
        tax = transfers if header_tax == 0 else header_tax
        signed = sum((_r(line["declared_amount"], 2) + _r(x, 2) for line, x in zip(d["lines"], all_taxes)), Decimal(0))
        out[key] = ("done", None, (_r(untaxed, 2), _r(tax, 2), _r(untaxed + header_tax, 2), _r(signed, 2)))
    return out
