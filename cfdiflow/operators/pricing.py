"""Prices, tax lines and totals of staged documents, in exact decimals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cfdiflow.functions.joins import bounded_broadcast
from cfdiflow.functions.money import DEC2, DEC6, round2
from cfdiflow.operators.documents import (DOC_KEY, LINE_KEY, document_transfers, line_fields, line_tax_entries,
                                          rated_transfers, valid_documents)
from cfdiflow.operators.matching import taxes_by_rate



def _zero2():
    return F.lit(0).cast(DEC2)


def _zero6():
    return F.lit(0).cast(DEC6)


def net_price(price: Column, discount: Column) -> Column:
    return F.round(price * (F.lit(100) - discount) / F.lit(100), 6).cast(DEC6)


def with_taxes(subtotal: Column, rates: Column) -> Column:
    """``subtotal`` plus, for each of ``rates``, its share rounded to cents."""
    taxes = F.aggregate(rates, _zero2(), lambda acc, r: (acc + round2(subtotal * r / F.lit(100))).cast(DEC2))
    return round2(subtotal + taxes)


def _with_tax_map(docs: DataFrame, taxes: DataFrame, company_id: int | None = None) -> DataFrame:
    """Readable documents with ``_taxes``, the purchase taxes by rate.

    Taxes are few, so one row holds them all and goes to every task; documents
    are then priced where they are.
    """
    by_rate = taxes_by_rate(taxes, "vendor", company_id)
    entries = F.collect_list(F.struct("rate", F.struct("tax_id", "account_id")))
    return valid_documents(docs).join(F.broadcast(by_rate.agg(F.map_from_entries(entries).alias("_taxes"))))


def priced_document_lines(docs: DataFrame, taxes: DataFrame) -> DataFrame:
    """Every vendor line with its prices and matched taxes, read and priced
    within its document's row: no shuffle.  See :func:`price_lines`."""
    rows = _with_tax_map(docs, taxes).select(*DOC_KEY, "version", "_taxes", F.posexplode("lines").alias("_pos", "_line"))
    fields = line_fields(F.col("_line"))
    none = F.array().cast("array<struct<kind:string,rate:decimal(9,4),amount:decimal(18,6)>>")
    entries = F.when(F.col("version") == "3.3", line_tax_entries(F.col("_line"))).otherwise(none)
    read = rows.select(*DOC_KEY, (F.col("_pos") + 1).cast("int").alias("line_no"), *[v.alias(k) for k, v in fields.items()],
                       net_price(fields["price_unit"], fields["discount"]).alias("net_price"), entries.alias("_entries"), "_taxes")
    matched = F.filter("_entries", lambda t: F.try_element_at("_taxes", t["rate"]).isNotNull())
    sums = F.aggregate("_entries", F.lit(0).cast("decimal(28,6)"), lambda acc, t: (acc + t["amount"]).cast("decimal(28,6)"))
    priced = read.withColumn("subtotal", round2(F.col("quantity") * F.col("net_price"))).withColumn("_matched", matched)
    return priced.withColumn("total_taxes", round2(sums)) \
        .withColumn("total", with_taxes(F.col("subtotal"), F.transform("_matched", lambda t: t["rate"]))) \
        .withColumn("tax_ids", F.transform("_matched", lambda t: F.try_element_at("_taxes", t["rate"])["tax_id"])) \
        .drop("_entries", "_taxes", "_matched")


def _document_amounts(docs: DataFrame, taxes: DataFrame, acting_company_id: int) -> DataFrame:
    """``untaxed``, the sum of the lines' subtotals, and ``entries``, the declared
    transfers that match a tax, of every readable document."""
    def subtotal(line: Column) -> Column:
        fields = line_fields(line)
        return round2(fields["quantity"] * net_price(fields["price_unit"], fields["discount"]))

    untaxed = F.aggregate(F.transform("lines", subtotal), _zero2(), lambda acc, x: (acc + x).cast(DEC2))
    entries = F.transform(rated_transfers(F.col("doc_transfers")), lambda t: F.struct(
        t["tax_no"].alias("tax_no"), t["amount"].cast(DEC6).alias("amount"), F.try_element_at("_taxes", t["rate"]).alias("tax")))
    return _with_tax_map(docs, taxes, acting_company_id).select(
        *DOC_KEY, F.col("total_text").try_cast(DEC6).alias("declared_total"), untaxed.alias("untaxed"),
        F.filter(entries, lambda t: t["tax"].isNotNull()).alias("entries"))


def document_tax_lines(docs: DataFrame, taxes: DataFrame, acting_company_id: int = 1) -> DataFrame:
    """:func:`vendor_tax_lines` of documents as they came, without a shuffle."""
    rows = _document_amounts(docs, taxes, acting_company_id).select(*DOC_KEY, "untaxed", F.explode("entries").alias("t"))
    return rows.select(*DOC_KEY, "t.tax_no", "t.tax.tax_id", "t.tax.account_id", "t.amount",
                       F.col("untaxed").alias("base"), F.lit(True).alias("manual"))


def document_totals(docs: DataFrame, taxes: DataFrame, acting_company_id: int = 1) -> DataFrame:
    """:func:`staged_totals` of documents as they came, without a shuffle."""
    tax = F.aggregate("entries", _zero2(), lambda acc, t: (acc + round2(t["amount"])).cast(DEC2))
    return _totals(_document_amounts(docs, taxes, acting_company_id), F.col("untaxed"), tax)


def _totals(rows: DataFrame, untaxed: Column, tax: Column) -> DataFrame:
    return rows.select(
        *DOC_KEY,
        untaxed.cast(DEC2).alias("amount_untaxed"),
        tax.cast(DEC2).alias("amount_tax"),
        (untaxed + tax).cast(DEC2).alias("amount_total"),
        round2(F.col("declared_total")).alias("declared_total"),
        round2(untaxed + tax - round2(F.col("declared_total"))).alias("total_diff"),
    )


def price_lines(lines: DataFrame, matched_taxes: DataFrame) -> DataFrame:
    """Price vendor lines: net unit price, subtotal, taxes and total.

    ``matched_taxes`` are the line's tax entries (vendor side) with
    ``matched`` from ``match_taxes``.  ``total_taxes`` sums every entry's
    amount; ``total`` adds, per matched tax, the subtotal × rate rounded to
    cents, and is the subtotal on lines with no matched tax.
    """
    priced = lines.withColumn("net_price", net_price(F.col("price_unit"), F.col("discount"))) \
        .withColumn("subtotal", round2(F.col("quantity") * F.col("net_price")))
    per_line = matched_taxes.groupBy(*LINE_KEY).agg(
        F.sum("amount").alias("_taxes"),
        F.collect_list(F.when(F.col("matched"), F.col("rate"))).alias("_rates"))
    out = priced.join(per_line, LINE_KEY, "left")
    rates = F.coalesce(F.col("_rates"), F.array().cast("array<decimal(9,4)>"))
    return out.withColumn("total_taxes", round2(F.coalesce(F.col("_taxes"), _zero6()))) \
        .withColumn("total", with_taxes(F.col("subtotal"), rates)).drop("_taxes", "_rates")


def document_untaxed(priced_lines: DataFrame) -> DataFrame:
    """(doc key, untaxed): the sum of line subtotals of each document."""
    return priced_lines.groupBy(*DOC_KEY).agg(F.sum("subtotal").cast(DEC2).alias("untaxed"))


def vendor_tax_lines(docs: DataFrame, priced_lines: DataFrame, taxes: DataFrame,
                     acting_company_id: int = 1) -> DataFrame:
    """Document-level tax lines of vendor bills from their declared transfers.

    An entry is kept when its percentage equals the rate of an active
    purchase tax of the acting company (lowest tax id); other entries are
    dropped and rows are not merged.  The base is the whole document's
    untaxed amount.
    """
    lookup = bounded_broadcast(taxes_by_rate(taxes, "vendor", acting_company_id).select(
        F.col("rate").alias("_rate"), "tax_id", "account_id"))
    entries = document_transfers(docs)
    matched = entries.join(lookup, entries["rate"] == F.col("_rate"), "inner").drop("_rate")
    with_base = matched.join(document_untaxed(priced_lines), DOC_KEY, "left")
    return with_base.select(
        *DOC_KEY, "tax_no", "tax_id", "account_id", F.col("amount").cast(DEC6).alias("amount"),
        F.coalesce(F.col("untaxed"), _zero2()).cast(DEC2).alias("base"),
        F.lit(True).alias("manual"))


def staged_totals(headers: DataFrame, priced_lines: DataFrame, tax_lines: DataFrame) -> DataFrame:
    """Untaxed, tax and total of each vendor document.

    Tax is the sum of its tax lines, each rounded to cents first; sums over
    no rows are 0.  ``total_diff`` compares with the declared XML total.
    """
    untaxed = document_untaxed(priced_lines)
    tax = tax_lines.groupBy(*DOC_KEY).agg(F.sum(round2(F.col("amount"))).cast(DEC2).alias("_tax"))
    out = headers.select(*DOC_KEY, "declared_total").join(untaxed, DOC_KEY, "left").join(tax, DOC_KEY, "left")
    return _totals(out, F.coalesce(F.col("untaxed"), _zero2()), F.coalesce(F.col("_tax"), _zero2()))


def customer_line_amounts(lines: DataFrame, line_taxes: DataFrame) -> DataFrame:
    """Issued-invoice lines: subtotal is the declared amount, total adds all
    tax entries (withholdings negative); discounts are ignored."""
    per_line = line_taxes.groupBy(*LINE_KEY).agg(
        F.sum("amount").alias("_taxes"),
        F.sum(F.when(F.col("kind") == "transfer", F.col("amount"))).alias("_transfers"))
    out = lines.join(per_line, LINE_KEY, "left")
    taxes = F.coalesce(F.col("_taxes"), _zero6())
    return out.withColumn("discount", _zero6()) \
        .withColumn("subtotal", round2(F.col("declared_amount"))) \
        .withColumn("total_taxes", round2(taxes)) \
        .withColumn("transfer_taxes", F.coalesce(F.col("_transfers"), _zero6())) \
        .withColumn("total", round2(F.col("declared_amount") + taxes)) \
        .drop("_taxes", "_transfers")


def customer_tax_lines(matched_taxes: DataFrame, headers: DataFrame) -> DataFrame:
    """One tax line per issued document and matched tax: the signed sum, with
    the document's SubTotal as base."""
    grouped = matched_taxes.where(F.col("matched")).groupBy(*DOC_KEY, "tax_id").agg(
        F.sum("amount").cast(DEC6).alias("amount"),
        F.min("tax_account_id").alias("account_id"))
    bases = headers.select(*DOC_KEY, F.col("declared_subtotal").cast(DEC6).alias("base"))
    return grouped.join(bases, DOC_KEY, "left").select(
        *DOC_KEY, "tax_id", "account_id", "amount", "base", F.lit(True).alias("manual"))


def ledger_totals(headers: DataFrame, lines: DataFrame, header_tax: DataFrame,
                  fallback: str = "total_taxes") -> DataFrame:
    """Ledger header totals of each document.

    ``lines`` carry ``subtotal`` and ``total_taxes``; ``header_tax`` gives
    (doc key, header_tax): the staged tax (vendor) or the declared transferred
    tax (customer).  Tax falls back to the line taxes when the header tax is
    0; the total never falls back.  The signed total sums subtotal plus line
    taxes and is never negated or converted.
    """
    sums = lines.groupBy(*DOC_KEY).agg(
        F.sum("subtotal").alias("_untaxed"), F.sum(fallback).alias("_line_taxes"),
        F.sum(F.col("subtotal") + F.col("total_taxes")).alias("_signed"))
    out = headers.select(*DOC_KEY, "declared_total").join(sums, DOC_KEY, "left") \
        .join(header_tax, DOC_KEY, "left")
    untaxed = F.coalesce(F.col("_untaxed"), _zero2())
    htax = F.coalesce(F.col("header_tax"), _zero6())
    tax = F.when(htax == 0, F.coalesce(F.col("_line_taxes"), _zero6())).otherwise(htax)
    total = untaxed + htax
    return out.select(
        *DOC_KEY,
        round2(untaxed).alias("amount_untaxed"),
        round2(tax).alias("amount_tax"),
        round2(total).alias("amount_total"),
        round2(F.coalesce(F.col("_signed"), _zero2())).alias("amount_total_signed"),
        round2(total - F.col("declared_total")).alias("total_diff"),
    )
