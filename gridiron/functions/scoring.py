"""Fantasy scoring of a play.

A play is worth 0.01 points per yard plus 0.01 per touchdown. Points are
summed as exact integer hundredths ("units") and turned into a double only
at output, so sums and rankings never suffer rounding drift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units per yard and per touchdown: one hundredth of a point each.
PER_YARD = 1
PER_TOUCHDOWN = 1
UNITS_PER_POINT = 100


def or_zero(col: Column) -> Column:
    """A missing touchdown flag or prior total counts as 0."""
    return F.coalesce(col, F.lit(0))


def play_units(yards: Column | str = "yards", touchdown: Column | str = "touchdown",
               per_yard: int = PER_YARD, per_touchdown: int = PER_TOUCHDOWN) -> Column:
    """Points of one play, in integer hundredths (a LONG)."""
    yards = F.col(yards) if isinstance(yards, str) else yards
    touchdown = F.col(touchdown) if isinstance(touchdown, str) else touchdown
    return (yards.cast("long") * F.lit(per_yard)
            + or_zero(touchdown).cast("long") * F.lit(per_touchdown))


def to_points(units: Column | str) -> Column:
    """Integer hundredths to points, as a double."""
    units = F.col(units) if isinstance(units, str) else units
    return units.cast("double") / F.lit(UNITS_PER_POINT)
