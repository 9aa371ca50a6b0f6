"""Ledger and analytic accounts of invoice lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cfdiflow.functions.joins import bounded_broadcast
from cfdiflow.functions.money import DEC2, round2
from cfdiflow.operators.trade import convert_amount, rate_intervals, rate_on


def assign_ledger_accounts(lines: DataFrame, products: DataFrame, side: str = "vendor",
                           default_account_id: int = 6000) -> DataFrame:
    """Add ``account_id``, ``source`` and ``error`` to matched lines.

    Vendor lines take the expense account for consumables and services and
    the stock-input account otherwise; customer lines take the income
    account.  A missing product account falls back to the default account.
    Lines without product get no account.
    """
    p = products.select(F.col("product_id").alias("_pid"), F.col("type").alias("_ptype"),
                        "income_account_id", "expense_account_id", "stock_input_account_id")
    out = lines.join(p, F.col("product_id") == F.col("_pid"), "left")
    if side == "vendor":
        own = F.when(F.col("_ptype").isin("consu", "service"), F.col("expense_account_id")) \
            .otherwise(F.col("stock_input_account_id"))
    elif side == "customer":
        own = F.col("income_account_id")
    else:
        raise ValueError(f"unknown side {side!r}")
    has_product = F.col("product_id").isNotNull()
    account = F.when(has_product, F.coalesce(own, F.lit(default_account_id).cast("bigint")))
    source = F.when(~has_product, "none").when(own.isNull(), "default").otherwise("product")
    error = (account.isNull() & has_product) if side == "vendor" else account.isNull()
    return out.withColumn("account_id", account.cast("bigint")).withColumn("source", source) \
        .withColumn("error", F.coalesce(error, F.lit(False))) \
        .drop("_pid", "_ptype", "income_account_id", "expense_account_id", "stock_input_account_id")


def mapped_accounts(records: DataFrame, account_id: int) -> DataFrame:
    """``position_id, mapped_account_id``: the account that each fiscal position
    puts in place of ``account_id``, from the active mapping with the lowest
    record_id."""
    rows = records.where((F.col("kind") == "account_mapping") & F.col("active") & (F.col("account_id") == account_id)
                         & F.col("position_id").isNotNull() & F.col("mapped_account_id").isNotNull())
    first = F.min(F.struct("record_id", "mapped_account_id"))
    return rows.groupBy("position_id").agg(first["mapped_account_id"].alias("mapped_account_id"))


def map_default_accounts(lines: DataFrame, records: DataFrame, account_id: int) -> DataFrame:
    """Put the account that each line's fiscal position names in place of the
    default ``account_id``, for lines of :func:`assign_ledger_accounts` with
    ``position_id`` whose product has no account of its own."""
    mapped = bounded_broadcast(mapped_accounts(records, account_id).withColumnRenamed("position_id", "_position"))
    own = F.when(F.col("source") == "product", F.col("account_id"))
    return lines.join(mapped, F.col("position_id") == F.col("_position"), "left") \
        .withColumn("account_id", F.coalesce(own, "mapped_account_id", F.lit(account_id)).cast("bigint")) \
        .drop("_position", "mapped_account_id")


def analytic_defaults_by_key(defaults: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-company defaults reduced to one row per product and per category;
    a repeated key keeps the lowest non-null value of each account."""
    by_product = defaults.where(F.col("product_id").isNotNull()).groupBy("company_id", "product_id").agg(
        F.min("income_analytic_id").alias("p_income"), F.min("expense_analytic_id").alias("p_expense"),
        F.lit(True).alias("p_found"))
    by_category = defaults.where(F.col("category_id").isNotNull()).groupBy("company_id", "category_id").agg(
        F.min("income_analytic_id").alias("c_income"), F.min("expense_analytic_id").alias("c_expense"),
        F.lit(True).alias("c_found"))
    return by_product, by_category


def assign_analytic_accounts(lines: DataFrame, invoices: DataFrame, products: DataFrame,
                             defaults: DataFrame, overwrite: bool = False) -> DataFrame:
    """Fill each line's analytic account from the company's defaults.

    Customer documents (out_*) take the income analytic, vendor documents
    (in_*) the expense one; the product's row wins over its category's.
    Without ``overwrite`` a set account is kept; with it the default replaces
    it, even when null.  Lines without product are untouched.
    """
    inv = invoices.select(F.col("invoice_id").alias("_iid"), F.col("company_id").alias("_company"),
                          F.col("type").alias("_type"))
    return with_default_analytics(lines.join(inv, F.col("invoice_id") == F.col("_iid"), "left"), products, defaults,
                                  overwrite).select(*[c for c in lines.columns if c != "analytic_id"], "analytic_id")


def with_default_analytics(lines: DataFrame, products: DataFrame, defaults: DataFrame,
                           overwrite: bool = False) -> DataFrame:
    """:func:`assign_analytic_accounts` for lines that already have their
    invoice's company and type as ``_company`` and ``_type``."""
    by_product, by_category = analytic_defaults_by_key(defaults)
    prod = products.select(F.col("product_id").alias("_pid"), F.col("category_id").alias("_cat"))
    out = lines.join(prod, F.col("product_id") == F.col("_pid"), "left") \
        .join(by_product.withColumnsRenamed({"company_id": "_pc", "product_id": "_pp"}),
              (F.col("_company") == F.col("_pc")) & (F.col("product_id") == F.col("_pp")), "left") \
        .join(by_category.withColumnsRenamed({"company_id": "_cc", "category_id": "_ccat"}),
              (F.col("_company") == F.col("_cc")) & (F.col("_cat") == F.col("_ccat")), "left")
    income = F.col("_type").isin("out_invoice", "out_refund")
    expense = F.col("_type").isin("in_invoice", "in_refund")
    from_product = F.when(income, F.col("p_income")).when(expense, F.col("p_expense"))
    from_category = F.when(income, F.col("c_income")).when(expense, F.col("c_expense"))
    default = F.when(F.col("p_found").isNotNull(), from_product).otherwise(from_category)
    has_product = F.col("product_id").isNotNull()
    if overwrite:
        value = F.when(has_product, default).otherwise(F.col("analytic_id"))
    else:
        value = F.when(has_product & F.col("analytic_id").isNull(), default).otherwise(F.col("analytic_id"))
    keep = [c for c in lines.columns if c != "analytic_id"]
    return out.select(*keep, value.cast("bigint").alias("analytic_id"))


def analytic_statement(invoices: DataFrame, lines: DataFrame, products: DataFrame, defaults: DataFrame,
                       companies: DataFrame, rates: DataFrame) -> DataFrame:
    """Income and expense per company, analytic account and month.

    Covers the lines of open and paid invoices.  Line subtotals are converted
    to the company's currency at its rate for the invoice date; credit notes
    count against their side.  Lines without a rate or company add nothing and
    are counted as ``unconverted``.  Rates are looked up once per invoice, and
    lines are summed before they are shuffled by account.
    """
    own = companies.select(F.col("company_id").alias("_cid"), F.col("currency_code").alias("_own"))
    inv = invoices.where(F.col("state").isin("open", "paid")) \
        .join(bounded_broadcast(own), F.col("company_id") == F.col("_cid"), "left")
    intervals = rate_intervals(rates)
    inv = rate_on(inv, intervals, F.col("company_id"), F.col("currency_code"), F.col("invoice_date"), "_from")
    inv = rate_on(inv, intervals, F.col("company_id"), F.col("_own"), F.col("invoice_date"), "_to").select(
        "invoice_id", F.col("company_id").alias("_company"), F.col("type").alias("_type"),
        F.trunc("invoice_date", "month").alias("month"), (F.col("currency_code") == F.col("_own")).alias("_same"),
        "_from", "_to")
    rows = with_default_analytics(
        lines.select("invoice_id", "product_id", "analytic_id", "subtotal").join(inv, "invoice_id"), products, defaults)
    amount = F.when(F.col("_same"), F.col("subtotal")) \
        .otherwise(convert_amount(F.col("subtotal"), F.col("_from"), F.col("_to"), 2)).cast(DEC2)

    def net(side: str) -> Column:
        signed = F.when(F.col("_type") == f"{side}_invoice", F.col("_amount")) \
            .when(F.col("_type") == f"{side}_refund", -F.col("_amount"))
        return F.coalesce(F.sum(signed), F.lit(0)).cast(DEC2)
    sums = rows.withColumn("_amount", amount).groupBy(F.col("_company").alias("company_id"), "analytic_id", "month").agg(
        net("out").alias("income"), net("in").alias("expense"), F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_amount").isNull()).alias("unconverted"))
    return sums.select("company_id", "analytic_id", "month", "income", "expense",
                       (F.col("income") - F.col("expense")).cast(DEC2).alias("balance"), "lines", "unconverted")


def journal_entries(invoices: DataFrame, lines: DataFrame, taxes: DataFrame) -> DataFrame:
    """Balanced journal entries of booked vendor bills and credit notes.

    Each document gets one row per account of its lines and of its taxes, and
    one on the vendor's payable account (``account_id`` of ``invoices``) with the
    sum of these.  Bills debit lines and taxes and credit the payable; credit
    notes do the reverse.  Negative sums stay negative on their side.
    """
    parts = lines.select("invoice_id", F.lit("line").alias("kind"), "account_id", F.col("subtotal").alias("_amount")) \
        .unionByName(taxes.select("invoice_id", F.lit("tax").alias("kind"), "account_id", round2(F.col("amount")).alias("_amount")))
    total = F.coalesce(F.sum("_amount"), F.lit(0)).cast(DEC2).alias("_amount")
    payable = invoices.select("invoice_id", "account_id") \
        .join(parts.groupBy("invoice_id").agg(total), "invoice_id", "left") \
        .select("invoice_id", F.lit("payable").alias("kind"), "account_id",
                F.coalesce("_amount", F.lit(0)).cast(DEC2).alias("_amount"))
    rows = parts.groupBy("invoice_id", "kind", "account_id").agg(total).unionByName(payable) \
        .join(invoices.select("invoice_id", "upload_id", "member_name", "type", "invoice_date", "currency_code"), "invoice_id")
    debit = (F.col("kind") == "payable") == (F.col("type") == "in_refund")
    zero = F.lit(0).cast(DEC2)
    return rows.select(
        "invoice_id", "upload_id", "member_name", "kind", "account_id", F.col("invoice_date").alias("entry_date"),
        "currency_code", F.when(debit, F.col("_amount")).otherwise(zero).alias("debit"),
        F.when(debit, zero).otherwise(F.col("_amount")).alias("credit"))
