"""Exact decimal money arithmetic.

Amounts are ``decimal(18,6)`` while read, and ``decimal(18,2)`` once rounded.
Spark rounds decimals half-up with ``round``; casts between steps keep the
intermediate precision from collapsing.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

DEC6 = "decimal(18,6)"
DEC2 = "decimal(18,2)"
DEC3 = "decimal(18,3)"
RATE = "decimal(9,4)"


def to_dec(col: Column, default: float | int | None = None) -> Column:
    """Text to ``decimal(18,6)``; unparseable text gives null (or ``default``)."""
    value = col.try_cast(DEC6)
    if default is None:
        return value
    return F.coalesce(value, F.lit(default).cast(DEC6))


def round2(col: Column) -> Column:
    """Half-up to 2 decimals, typed ``decimal(18,2)``."""
    return F.round(col, 2).cast(DEC2)


def round_to(col: Column, scale: int, typ: str) -> Column:
    return F.round(col, scale).cast(typ)


def divide_half_up(numerator: Column, divisor: Column, scale: int, typ: str) -> Column:
    """``numerator / divisor`` rounded half-up once, to ``scale`` places.

    Spark already rounds a quotient to a few places more, so that rounding it
    again may carry up what is just below a half.  Such a result is told by
    multiplying back and taken down by one unit.  A zero or null divisor gives
    null.  The divisor has at most 18 digits, the result 12 before the point.
    """
    quotient = F.round(F.try_divide(numerator, divisor), scale).cast(typ)
    unit = F.lit(Decimal(1).scaleb(-scale))
    edge = (F.abs(quotient) - F.lit(Decimal(5).scaleb(-scale - 1))).cast(f"decimal(19,{scale + 1})")
    carried = (edge * F.abs(divisor)).cast("decimal(38,16)") > F.abs(numerator).cast("decimal(38,16)")
    return F.when(carried, quotient - F.signum(quotient).cast("decimal(1,0)") * unit).otherwise(quotient).cast(typ)


def money_text(symbol: Column, amount: Column) -> Column:
    """'$ 1,234.50': symbol, a space, then the amount with comma thousands.

    The amount is rounded half-up to 2 first; ``format_number`` then only adds
    separators and never rounds again.
    """
    rounded = F.round(amount.cast(DEC2), 2)
    return F.concat(F.coalesce(symbol, F.lit("")), F.lit(" "), F.format_number(rounded, 2))
