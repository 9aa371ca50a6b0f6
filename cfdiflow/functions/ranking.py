"""Row numbers within groups that stay correct and parallel for hot groups.

A plain ``row_number()`` window sorts each group inside one task.  When one
group holds a large share of all rows (many copies of one file, one busy
UUID), that task becomes the job.  ``group_row_number`` first looks for
groups above a size threshold (one aggregate over the keys).  Without any,
it is a plain window.  Otherwise small groups are ranked by the window and
hot groups by a global range-partitioned sort: the sorted hot rows are
staged with their partition number, each partition numbers its own slice of
a group, and per-partition counts (a small table: hot groups × partitions)
give the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cfdiflow.functions.joins import bounded_broadcast

# Groups above this many rows are ranked by the distributed path.
HOT_GROUP_ROWS = 100_000


def group_row_number(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     name: str = "row_no", hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Add ``name``: the 1-based position of each row in its group by ``order``.

    ``order`` must make rows unique inside a group.  Rows with a null key are
    a group of their own, as with a window.
    """
    from cfdiflow.session import stage

    keys = list(keys)
    order = list(order)
    window = Window.partitionBy(*keys).orderBy(*order)
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_group_rows"))
    hot_keys = sizes.where(F.col("_group_rows") > hot_rows).select(*keys)
    if hot_keys.limit(1).count() == 0:
        return df.withColumn(name, F.row_number().over(window))

    # There are at most (rows / hot_rows) hot keys: stage them once, so the
    # key counts are not recomputed, and broadcast them when proven small.
    marked = bounded_broadcast(stage(hot_keys, "ranking_hot_keys").withColumn("_hot", F.lit(True)))
    tagged = df.join(marked, [df[k].eqNullSafe(marked[k]) for k in keys], "left") \
        .select(df["*"], marked["_hot"])
    small = tagged.where(F.col("_hot").isNull()).drop("_hot")
    small_ranked = small.withColumn(name, F.row_number().over(window))

    # Hot groups: a global sort splits each group over many partitions; the
    # sorted rows are staged so that every later read sees the same slices.
    hot = tagged.where(F.col("_hot")).drop("_hot")
    sliced = stage(hot.orderBy(*(keys + order)).withColumn("_part", F.spark_partition_id()),
                   "ranking_hot_groups")
    local = sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*(keys + ["_part"])).orderBy(*order)))
    counts = sliced.groupBy(*(keys + ["_part"])).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(
            Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
    join_cond = [local[k].eqNullSafe(offsets[k]) for k in keys] + [local["_part"] == offsets["_part"]]
    hot_ranked = local.join(offsets, join_cond, "left").select(local["*"], offsets["_offset"]) \
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")) \
        .drop("_part", "_local", "_offset")
    return small_ranked.unionByName(hot_ranked.select(small_ranked.columns))


def first_by(order: Sequence[Column], value: Column) -> Column:
    """Aggregate: the value of the first row by ``order`` (a struct minimum)."""
    return F.min(F.struct(*order, value.alias("_v")))["_v"]
