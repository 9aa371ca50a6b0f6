"""Totals over the earlier rows of a group, for groups of any size.

A window would sort a whole group in one task.  Here a global sort cuts the
rows into slices, each slice adds up its own part of a group, and what earlier
slices hold of that group is added on top.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cfdiflow.session import stage

# Rows of one slice have ids that share the bits above these.
SLICE_BITS = 33


def in_order(rows: DataFrame, order: Sequence[str | Column], keep: Sequence[str | Column]) -> DataFrame:
    """The columns ``keep`` of all rows, with ``row_at``, which grows in ``order``.

    The result is written to the shared folder, so that equal rows keep their
    places however often it is read.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return stage(ordered.select(*keep, F.monotonically_increasing_id().alias("row_at")), "ordered")


def running(rows: DataFrame, group: Sequence[str], sums: Mapping[str, Column] | None = None,
            xors: Mapping[str, Column] | None = None) -> DataFrame:
    """Add to rows of :func:`in_order` the totals over their group's earlier rows.

    ``sums`` and ``xors`` map each new column to the numbers that are added up
    or combined bit by bit; the first row of a group gets 0.  The order must
    start with the group's columns.  Null is a group of its own.
    """
    totals = [(name, F.sum, Column.__add__, value) for name, value in (sums or {}).items()]
    totals += [(name, F.bit_xor, Column.bitwiseXOR, value) for name, value in (xors or {}).items()]
    own = [f"_own_{i}" for i in range(len(group))]
    sliced = rows.withColumn("_slice", F.shiftright("row_at", SLICE_BITS))
    # A slice goes on with one group at most, so there is a row per slice at most.
    parts = sliced.groupBy("_slice", *[F.col(g).alias(o) for g, o in zip(group, own)]).agg(
        *[total(value).alias(f"_{name}") for name, total, _, value in totals])
    earlier = Window.partitionBy(*own, F.lit(0)).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("_slice", *own, F.count(F.lit(1)).over(earlier).alias("_before"),
                           *[total(f"_{name}").over(earlier).alias(f"_{name}") for name, total, _, _ in totals]).where("_before > 0")
    same = F.col("_slice") == F.col("_from")
    for g, o in zip(group, own):
        same &= F.col(g).eqNullSafe(F.col(o))
    joined = sliced.join(F.broadcast(carried.withColumnRenamed("_slice", "_from")), same, "left")
    within = Window.partitionBy("_slice", *group).orderBy("row_at").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    return joined.select(*rows.columns, *[
        add(F.coalesce(total(value).over(within), zero), F.coalesce(f"_{name}", zero)).alias(name)
        for name, total, add, value in totals])

