"""cfdiflow: Mexican electronic-invoice (CFDI) processing on Spark.

The package turns uploaded invoice XML files and ZIP archives into parsed
documents, matches them to master data, validates and deduplicates them, books
them into ledger tables, values export invoices for customs, loads the tax
authority's address and tariff catalogs, and builds the datasets behind printed
invoices and XML complements.  Every job is a function from DataFrames to a
DataFrame; the ``plans`` package wires them to tables stored as Parquet.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
