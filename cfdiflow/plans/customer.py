"""Jobs of the issued-invoice (customer) path."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cfdiflow.operators import documents as D
from cfdiflow.operators import matching as M
from cfdiflow.operators import pricing as P
from cfdiflow.operators import validation as V
from cfdiflow.plans.common import Inputs

DOC_KEY = D.DOC_KEY
LINE_KEY = D.LINE_KEY


class CustomerStage:
    """The staged customer-path tables of one folder, built on demand."""

    def __init__(self, spark: SparkSession, folder: str, acting_company_id: int = 1):
        self.inputs = Inputs(spark, folder)
        self.t = self.inputs.t
        self.acting = acting_company_id

    @cached_property
    def docs(self) -> DataFrame:
        return self.inputs.docs()

    @cached_property
    def headers(self) -> DataFrame:
        h = D.customer_headers(self.docs)
        subtotal = self.docs.select(
            *DOC_KEY, F.col("subtotal_text").try_cast("decimal(18,6)").alias("declared_subtotal"),
            "version")
        return h.join(subtotal, DOC_KEY, "left")

    @cached_property
    def lines(self) -> DataFrame:
        return D.explode_lines(self.docs)

    @cached_property
    def line_taxes(self) -> DataFrame:
        return M.match_taxes(D.explode_line_taxes(self.docs, "customer"), self.t.taxes, "customer")

    @cached_property
    def matched_lines(self) -> DataFrame:
        return M.match_customer_products(self.lines, self.t.products)

    @cached_property
    def priced_lines(self) -> DataFrame:
        return P.customer_line_amounts(self.matched_lines, self.line_taxes)

    @cached_property
    def verdicts(self) -> DataFrame:
        return V.customer_verdicts(self.docs, self.headers, self.matched_lines, self.line_taxes,
                                   self.t.partners, self.t.products, self.acting)

    @cached_property
    def totals(self) -> DataFrame:
        header_tax = self.headers.select(*DOC_KEY, F.col("declared_tax").alias("header_tax"))
        return P.ledger_totals(self.headers, self.priced_lines, header_tax)


def customer_tax_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One tax line per issued document and matched tax."""
    s = CustomerStage(spark, folder)
    return P.customer_tax_lines(s.line_taxes, s.headers)


def customer_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Priced, product-matched lines of issued invoices with client item numbers."""
    s = CustomerStage(spark, folder)
    ids = D.split_line_identifiers(s.lines).select(*LINE_KEY, "client_item")
    return s.priced_lines.join(ids, LINE_KEY, "left").select(
        *LINE_KEY, "product_id", "match_count", "client_item", "discount", "subtotal",
        "total_taxes", "total")


def validate_customer_documents(spark: SparkSession, folder: str, acting_company_id: int = 1) -> DataFrame:
    """The verdict of every issued-invoice document."""
    s = CustomerStage(spark, folder, acting_company_id)
    return s.verdicts.select(*DOC_KEY, "state", "error_code")
