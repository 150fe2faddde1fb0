"""Exact decimal rounding for shares, percentages and means.

Rounding a double such as 1.005 to two places depends on its binary value and
differs between engines. Dashboards here round ratios of whole numbers, so the
rounding is done in integer arithmetic: half away from zero, exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals.

    Both inputs must be whole numbers. The result is a double, NULL when the
    denominator is NULL or not positive.
    """
    scale = 10 ** places
    # Decimals have room for sums that times 100 no longer fit a long.
    n = num.cast("decimal(24,0)")
    d = den.cast("decimal(20,0)")
    twice = F.abs(n) * F.lit(2 * scale) + d
    quotient = ((twice - twice % (d * 2)) / (d * 2)).cast("double")
    return F.when(d > 0, F.signum(n) * quotient / F.lit(float(scale)))


def thousandths(share: Column) -> Column:
    """A 3-decimal share as a whole number of thousandths (0.063 -> 63)."""
    return F.round(share * 1000).cast("long")
