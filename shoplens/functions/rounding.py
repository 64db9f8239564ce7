"""Rounding helpers.

Two rounding rules appear in the reports: half to even on computed doubles
(prices, forecasts, test statistics) and half away from zero on averages.
Averages of integer-valued measures are rounded exactly from their integer
sum and count, so the result does not depend on floating-point summation order
or on how the rows were partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_even(col: Column | str, places: int = 0) -> Column:
    """Round a double half to even at ``places`` decimals: rint(x * 10^p) / 10^p."""
    c = _col(col)
    if places == 0:
        return F.rint(c)
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def half_up(col: Column | str, places: int = 2) -> Column:
    """Round a double half away from zero on its shortest decimal form."""
    return F.round(_col(col), places)


def ratio_half_up(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """numerator / denominator rounded half away from zero, computed exactly.

    Both inputs are non-negative integer expressions (sums and counts). The
    rounding is done with 38-digit integer arithmetic, so very large sums
    neither overflow nor pick up floating-point error. Null when the
    denominator is 0 or null.
    """
    scale = 10 ** places
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    quotient = F.call_function("div", num * F.lit(2 * scale) + den, den * F.lit(2))
    return F.when(den > 0, quotient.cast("double") / F.lit(float(scale)))


def tenths(col: Column | str) -> Column:
    """A value with one decimal place as an exact count of tenths."""
    return F.rint(_col(col) * F.lit(10.0)).cast("long")
