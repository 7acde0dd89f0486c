"""Rounding to a number of decimals.

Two conventions appear in the results: halves to even (statistics and
profiles) and halves away from zero (engagement aggregates).  Both scale the
binary value first and round the scaled number to an integer, so 1.005 at two
decimals gives 1.0 under both (its binary value lies just below the half).
Spark's own ``round(x, d)`` works on the decimal text instead and would give
1.01, which is why neither helper calls it with ``d > 0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _scaled(col: Column, digits: int, rounder) -> Column:
    if digits == 0:
        return rounder(col.cast("double"), 0)
    scale = float(10**digits)
    return rounder(col.cast("double") * F.lit(scale), 0) / F.lit(scale)


def round_half_even(col: Column, digits: int = 0) -> Column:
    """Round ``col`` to ``digits`` decimals, halves to the even neighbour."""
    return _scaled(col, digits, F.bround)


def round_half_up(col: Column, digits: int = 0) -> Column:
    """Round ``col`` to ``digits`` decimals, halves away from zero."""
    return _scaled(col, digits, F.round)


def whole_half_even(col: Column) -> Column:
    """Round to a whole number, halves to even, as a bigint."""
    return F.bround(col.cast("double"), 0).cast("bigint")
