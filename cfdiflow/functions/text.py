"""Text helpers for keys and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(col: Column | str) -> Column:
    """An empty string counts as missing: '' becomes null, other values stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def is_blank(col: Column | str) -> Column:
    """True when the value is null or the empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (c == F.lit(""))


def strip_slashes(col: Column) -> Column:
    """Remove every '/' from a text."""
    return F.replace(col, F.lit("/"), F.lit(""))
