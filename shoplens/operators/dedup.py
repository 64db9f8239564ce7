"""Keep the latest version of each key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str],
                   partitions: int | None = None) -> DataFrame:
    """One row per key: the row that is greatest in ``order`` (then in the other columns).

    Spark sorts rows by key to find the greatest struct. Most keys have a
    single version, so the rows are dealt out by key first and sorted in the
    small partitions after the shuffle: sorting whole input splits before it
    would spill them to disk and hardly make them fewer. Ties in ``order``
    are broken by the remaining columns, so the result does not depend on
    row order. ``partitions`` sets how many partitions there are, instead of
    the session's settings.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    dealt = df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
    return (dealt.groupBy(*keys).agg(F.max(packed).alias("_latest"))
            .select(*keys, *[F.col("_latest")[c].alias(c) for c in order + rest])
            .select(*df.columns))
