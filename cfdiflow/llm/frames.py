"""Small helpers that the corpus operations share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows handed to Python at once.  Documents can be long, so that the default
# of 10,000 rows could exceed a worker's memory.
ROWS_PER_BATCH = 512


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet table ``{folder}/{table}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def bounded_batches(spark: SparkSession) -> SparkSession:
    """Limit how many rows Python workers receive at once; returns the session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return spark


def keyed_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Only the key and the text of ``docs``, a null text being empty.

    Other columns are left behind, so their names can't clash with results.
    """
    return docs.select(F.col(key).cast("bigint").alias("doc_id"),
                       F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))


def text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Key column and texts of every batch of :func:`keyed_text`."""
    for batch in batches:
        if batch.num_rows:
            yield batch.column(0), batch.column(1).to_pylist()
