"""Broadcasting lookup tables only when their size is proven small.

A broadcast copies one side of a join to every task, so it is only safe for
a side whose size is bounded.  ``bounded_broadcast`` checks the bound before
hinting: it counts at most ``max_rows + 1`` rows of the side (a short job
that stops early) and marks the side for broadcast only when the count stays
within the limit.  A larger side is returned unmarked, and the join is then
planned by size: adaptive execution still broadcasts it when its measured
size is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``, and
otherwise shuffles both sides.

The check runs once per distinct plan and application: results are kept by
the plan's semantic hash, so a lookup table read by many jobs of one
application is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup sides up to this many rows are broadcast.  The lookups are narrow
# (a key and a few values), so this many rows stay within tens of megabytes.
BROADCAST_MAX_ROWS = 500_000

_CHECKED: dict[tuple[str, int, int], bool] = {}


def is_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows."""
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), max_rows)
    known = _CHECKED.get(key)
    if known is None:
        known = df.limit(max_rows + 1).count() <= max_rows
        _CHECKED[key] = known
    return known


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it holds at most ``max_rows`` rows,
    else ``df`` unchanged (the join is then planned by measured size)."""
    return F.broadcast(df) if is_bounded(df, max_rows) else df
