"""Exact half-away-from-zero rounding of ratios.

``round(a / b, 2)`` through a decimal quotient rounds twice (first to the
quotient's scale, then to 2 places) and can land on the wrong side of a .005
boundary for large denominators.  Integer arithmetic on unscaled values is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_2dp(numerator: Column, denominator: Column, out: str = "decimal(38,2)") -> Column:
    """round(numerator / denominator, 2), half away from zero.

    ``numerator`` has at most 2 decimal places; ``denominator`` is a positive
    count.  NULL when the denominator is 0 or NULL.
    """
    n = (numerator * F.lit(100)).cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    a = (F.abs(n) * F.lit(2) + d).cast("decimal(38,0)")
    b = (d * F.lit(2)).cast("decimal(38,0)")
    hundredths = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    signed = F.when(n < 0, -hundredths).otherwise(hundredths)
    return F.when(d > 0, (signed / F.lit(100)).cast(out))
