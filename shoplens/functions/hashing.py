"""Repeatable pseudo-random assignment from a salted key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def salted_uniform(salt: str, key: Column) -> Column:
    """A number in [0, 1) fixed by (salt, key): the first 52 bits of SHA-256.

    Independent of partitioning, row order and scale; another salt gives an
    independent draw.
    """
    digest = F.sha2(F.concat(F.lit(salt + ":"), key.cast("string")), 256)
    top = F.conv(F.substring(digest, 1, 13), 16, 10).cast("double")
    return top / F.lit(float(2 ** 52))


def weighted_choice(u: Column, labels: list[str], weights: list[float]) -> Column:
    """Pick a label by cumulative normalised weights for a uniform ``u``."""
    if not labels or len(labels) != len(weights):
        raise ValueError("labels and weights must be non-empty and of equal length")
    if any(w < 0 for w in weights) or sum(weights) <= 0:
        raise ValueError("weights must be non-negative with a positive sum")
    total = float(sum(weights))
    expr = None
    cumulative = 0.0
    for label, weight in zip(labels[:-1], weights[:-1]):
        cumulative += weight / total
        cond = u < F.lit(cumulative)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    last = F.lit(labels[-1])
    return last if expr is None else expr.otherwise(last)
