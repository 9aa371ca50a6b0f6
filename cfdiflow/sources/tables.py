"""Reading the stored tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "cfdi_uploads", "partners", "companies", "products", "analytic_defaults",
    "taxes", "currencies", "fx_rates", "units", "catalog_lines",
    "ledger_invoices", "ledger_lines", "master_records", "sat_product_codes",
    "preview_corrections", "catalog_searches",
)

# Declared schema of the upload table; the binary content is never inferred.
UPLOADS_DDL = (
    "upload_id bigint, batch_id string, file_name string, "
    "received_at timestamp_ntz, content binary"
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table, ``{folder}/{name}.parquet``."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if name == "cfdi_uploads":
        return spark.read.schema(UPLOADS_DDL).parquet(path)
    return spark.read.parquet(path)


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, f).partners``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
