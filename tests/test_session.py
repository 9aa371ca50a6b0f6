import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cfdiflow import session


def test_tables_of_large_rows_are_written_in_small_parts(spark, tmp_path):
    """A task holds one row group in memory, so its size must not grow with the table."""
    rows = session.tune(spark).range(0, 4000, 1, 1).select("id", F.array_join(F.transform(
        F.sequence(F.lit(1), F.lit(100)), lambda i: F.sha2(F.concat_ws("-", "id", i), 256)), "").alias("content"))
    session.stage(rows, "large", str(tmp_path / "large"))
    (file,) = (tmp_path / "large").glob("*.parquet")
    found = pq.ParquetFile(file).metadata
    assert found.num_rows == 4000 and found.num_row_groups > 1
    assert max(found.row_group(i).total_byte_size for i in range(found.num_row_groups)) < 16 << 20
