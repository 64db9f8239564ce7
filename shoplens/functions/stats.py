"""Distribution functions evaluated on the JVM.

Spark has no Student t or error function, but it ships Apache Commons Math;
``reflect`` calls its static methods. These run on a handful of summary rows
(one per metric or group), never per fact row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b), the regularized incomplete beta function."""
    return _reflect(_BETA, "regularizedBeta", x, a, b)


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of a t statistic with ``df`` degrees of freedom.

    p = I_{df/(df+t^2)}(df/2, 1/2). Null when t or df is null or df <= 0.
    """
    x = df / (df + t * t)
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0),
                  regularized_beta(x, df / F.lit(2.0), F.lit(0.5)))


def erfc(x: Column) -> Column:
    """Complementary error function."""
    return F.when(x.isNotNull(), _reflect(_ERF, "erfc", x))


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided p-value of a standard normal z, capped at 1."""
    return F.least(F.lit(1.0), erfc(F.abs(z) / F.lit(2.0 ** 0.5)))
