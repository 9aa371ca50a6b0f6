"""Table maintenance: currencies to enable, client item number backups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cfdiflow.functions.joins import bounded_broadcast
from cfdiflow.functions.text import is_blank


def currencies_needed(docs: DataFrame, currencies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(report, next currency table) for the codes that documents use.

    The report has one row per distinct non-empty code: the lowest currency
    with the code, 'activated' (it was inactive), 'already_active' or
    'unknown', and the number of documents.  The next table has those
    currencies active and is otherwise unchanged.
    """
    used = docs.where(~is_blank(F.col("currency_code"))).groupBy(
        F.col("currency_code").alias("code")).agg(F.count(F.lit(1)).alias("documents"))
    first = currencies.groupBy("code").agg(F.min(F.struct("currency_id", "active")).alias("c"))
    report = used.join(bounded_broadcast(first), "code", "left").select(
        "code", F.col("c.currency_id").alias("currency_id"),
        F.when(F.col("c").isNull(), "unknown").when(F.col("c.active"), "already_active")
        .otherwise("activated").alias("action"),
        "documents")
    to_enable = report.where(F.col("action") == "activated").select(
        F.col("currency_id").alias("_enable"))
    next_table = currencies.join(bounded_broadcast(to_enable), F.col("currency_id") == F.col("_enable"), "left") \
        .withColumn("active", F.col("active") | F.col("_enable").isNotNull()).drop("_enable")
    return report, next_table


def backup_identifiers(lines: DataFrame) -> DataFrame:
    """Copy the client item number into its backup where it is set ('' too)."""
    return lines.withColumn("client_item_backup",
                            F.coalesce(F.col("client_item"), F.col("client_item_backup")))


def restore_identifiers(lines: DataFrame) -> DataFrame:
    """Restore the client item number from a non-null backup ('' too)."""
    return lines.withColumn("client_item",
                            F.coalesce(F.col("client_item_backup"), F.col("client_item")))
