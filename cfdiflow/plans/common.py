"""Shared inputs of the jobs over one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cfdiflow import session
from cfdiflow.operators import documents as D
from cfdiflow.sources.tables import Tables
from cfdiflow.sources.uploads import raw_documents

# Parsed documents staged per (application, folder, upload table version), so
# that jobs of one application parse each upload table once.
_STAGED: dict[tuple[str, str, str], str] = {}


def listed_version(spark: SparkSession, path: str) -> str:
    """A text that changes with the names, sizes and times of the files below
    ``path``, on any storage that Spark reads; the files aren't opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return str(files.agg(F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()[0])


def _version(spark: SparkSession, folder: str) -> str:
    path = f"{folder.rstrip('/')}/cfdi_uploads.parquet"
    try:
        st = os.stat(session.local_path(path))
        return f"{st.st_mtime_ns}-{st.st_size}"
    except OSError:
        return listed_version(spark, path)


class Inputs:
    """Tables of one folder plus the staged document corpus."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = session.tune(spark)
        self.folder = folder
        self.t = Tables(spark, folder)

    def raw_docs(self) -> DataFrame:
        """Loose XML uploads and ZIP members, with their bytes."""
        return raw_documents(self.t.cfdi_uploads)

    def docs(self) -> DataFrame:
        """Parsed documents, staged as Parquet once per application."""
        key = (self.spark.sparkContext.applicationId, self.folder, _version(self.spark, self.folder))
        path = _STAGED.get(key)
        if path is not None:
            try:
                return self.spark.read.parquet(path)
            except Exception:
                _STAGED.pop(key, None)
        path = session.work_dir(self.spark, "parsed_documents")
        staged = session.stage(D.parse_documents(self.raw_docs()), "parsed_documents", path)
        _STAGED[key] = path
        return staged
