"""Preview corrections and re-validation of staged vendor documents.

Corrections arrive as tables: a partner per document, and per line an
analytic account, a discount, or a product where none matched.  Prices and
totals are recomputed from the corrected lines.  Re-validation repeats
header matching and the verdict over staged documents with the current
master data while keeping the staged (possibly corrected) lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cfdiflow.operators.documents import DOC_KEY, LINE_KEY
from cfdiflow.operators.pricing import price_lines, staged_totals


def latest_corrections(corrections: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """One row per key with the last value given for each field, by correction_id."""
    return corrections.groupBy(*keys).agg(*[
        F.max(F.when(F.col(f).isNotNull(), F.struct("correction_id", f)))[f].alias(f) for f in fields])


def apply_line_corrections(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Corrected staged lines.

    ``lines`` carry product_id, discount and analytic_id; ``corrections``
    has the line key and optional product_id, discount and analytic_id.  A
    product is only set where none matched; discount and analytic account
    replace the staged values when given.
    """
    c = corrections.select(*LINE_KEY, F.col("product_id").alias("_c_product"),
                           F.col("discount").alias("_c_discount"), F.col("analytic_id").alias("_c_analytic"))
    out = lines.join(c, LINE_KEY, "left")
    return out.withColumn("product_id", F.coalesce(F.col("product_id"), F.col("_c_product"))) \
        .withColumn("discount", F.coalesce(F.col("_c_discount"), F.col("discount")).cast("decimal(18,6)")) \
        .withColumn("analytic_id", F.coalesce(F.col("_c_analytic"), F.col("analytic_id"))) \
        .withColumn("corrected", F.col("_c_product").isNotNull() | F.col("_c_discount").isNotNull()
                    | F.col("_c_analytic").isNotNull()) \
        .drop("_c_product", "_c_discount", "_c_analytic")


def apply_document_corrections(headers: DataFrame, corrections: DataFrame) -> DataFrame:
    """Headers with the partner replaced where a correction gives one."""
    c = corrections.select(*DOC_KEY, F.col("partner_id").alias("_c_partner"))
    return headers.join(c, DOC_KEY, "left") \
        .withColumn("partner_id", F.coalesce(F.col("_c_partner"), F.col("partner_id"))).drop("_c_partner")


def corrected_totals(headers: DataFrame, lines: DataFrame, line_taxes: DataFrame,
                     tax_lines_fn) -> tuple[DataFrame, DataFrame]:
    """(priced lines, staged totals) recomputed from corrected lines.

    ``tax_lines_fn(priced_lines)`` builds the document tax lines, whose base
    is the corrected untaxed amount.
    """
    priced = price_lines(lines, line_taxes)
    return priced, staged_totals(headers, priced, tax_lines_fn(priced))


def revalidate(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compare staged verdicts with the verdicts of a new validation.

    Both have the document key, state and error_code.  ``cleared`` marks an
    error that the new validation no longer finds.
    """
    prev = previous.select(*DOC_KEY, F.col("state").alias("previous_state"),
                           F.col("error_code").alias("previous_error"))
    out = current.select(*DOC_KEY, "state", "error_code").join(prev, DOC_KEY, "left")
    return out.withColumn(
        "cleared", (F.col("previous_state") == "error") & (F.col("state") != "error"))
