"""Session settings and staging of intermediate tables.

Staged tables are written as Parquet below the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), so that lineage is cut, an executor loss
only recomputes from the staged files, and later readers prune columns.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Runtime settings that matter for these jobs: adaptive execution re-plans
# joins by measured size, coalesces small shuffle partitions and splits skewed
# ones (one vendor may issue a large share of all documents).  Rows can hold whole
# documents, so each task reads, hands to Python and writes only few of them at once.
RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "parquet.block.size": str(8 << 20),
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on; returns the session."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for staged data, as named by the session.

    ``spark.checkpoint.dir`` is used when set.  When the session names none
    (a local session, as in tests), a folder below the SQL warehouse is used
    and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        conf = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint folder for one job's output."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame reading it back."""
    spark = df.sparkSession
    target = path or work_dir(spark, name)
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme, for code that must use the local file system."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
