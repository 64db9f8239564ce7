"""Global ranks and exact quantiles without sending all rows to one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row into a single
partition. Instead the rows are range-partitioned on the sort key (Spark
samples the key to pick balanced boundaries), each partition is sorted and
counted, a running sum over the few partition counts gives each partition's
offset, and that offset is broadcast back. Quantiles work on the table of
distinct values with their counts, so a value shared by a large part of the
rows is one row, not a hot partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import shared_dir

_PART = "_rank_part"
_ROW = "_rank_row"


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame (totals, cutoffs) to every row of ``df``.

    The one-row side is broadcast through an equi-join on a constant key, so
    ``df`` is neither shuffled nor multiplied.
    """
    key = "_scalar_key"
    return (df.withColumn(key, F.lit(1))
            .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key)
            .drop(key))


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null equals null (a null group is a group)."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def _by_range(df: DataFrame, partitions: int | None, *cols) -> DataFrame:
    """Range-partition on ``cols``.

    Without an explicit count adaptive execution may merge adjacent ranges
    into fewer, larger partitions, which keeps them in key order.
    """
    if partitions:
        return df.repartitionByRange(partitions, *cols)
    return df.repartitionByRange(*cols)


def pin(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder: later reads, and recomputation after a lost
    executor, see exactly these rows and partitions, and its lineage is computed once."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _ranged(df: DataFrame, order: list[str], partitions: int | None) -> DataFrame:
    """Range-partition and sort by ``order``; tag each row with its partition and row id.

    The row id of ``monotonically_increasing_id`` is (partition << 33) + the
    row's index in the sorted partition.
    """
    return pin(_by_range(df, partitions, *order)
                   .sortWithinPartitions(*order)
                   .withColumn(_PART, F.spark_partition_id())
                   .withColumn(_ROW, F.monotonically_increasing_id()))


def _offsets(sizes: DataFrame, size_col: str) -> DataFrame:
    """Running total of partition sizes before each partition (a few rows, one per partition)."""
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(_PART, F.coalesce(F.sum(size_col).over(before), F.lit(0))
                        .cast("long").alias("_offset"))


def global_positions(df: DataFrame, order: list[str], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ascending ``order``.

    ``order`` must be unique per row (end it with a key) for the positions to
    be repeatable.
    """
    ranged = _ranged(df, order, partitions)
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_size"))
    in_part = F.col(_ROW) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (ranged.join(F.broadcast(_offsets(sizes, "_size")), _PART)
            .withColumn(name, F.col("_offset") + in_part + F.lit(1))
            .drop(_PART, _ROW, "_offset"))


def value_counts_with_positions(values: DataFrame, value: str,
                                partitions: int | None = None) -> DataFrame:
    """Distinct non-null values with their count and 0-based position range [start, end).

    ``start`` is the number of values strictly smaller, so the sorted
    sequence of all values holds this value at positions start .. end - 1.
    """
    counts = (values.where(F.col(value).isNotNull())
              .groupBy(value).agg(F.count(F.lit(1)).alias("_count")))
    ranged = pin(_by_range(counts, partitions, value)
                 .withColumn(_PART, F.spark_partition_id()))
    sizes = ranged.groupBy(_PART).agg(F.sum("_count").alias("_size"))
    running = Window.partitionBy(_PART).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumn("_within", F.sum("_count").over(running))
            .join(F.broadcast(_offsets(sizes, "_size")), _PART)
            .select(value, F.col("_count").alias("count"),
                    (F.col("_offset") + F.col("_within") - F.col("_count")).alias("start"),
                    (F.col("_offset") + F.col("_within")).alias("end")))


def exact_quantiles(values: DataFrame, value: str, probs: list[float],
                    partitions: int | None = None) -> DataFrame:
    """One row with ``q0 .. q{k-1}``: the exact quantiles of ``value`` at ``probs``.

    Linear interpolation between the sorted values at positions floor and
    ceil of (n - 1) * p, as pandas and DuckDB's quantile_cont do. Nulls are
    ignored; with no values every quantile is null.
    """
    positioned = value_counts_with_positions(values, value, partitions)
    n = positioned.agg(F.sum("count").alias("_n"))
    with_n = attach_scalars(positioned, n)
    wanted = []
    aggs = []
    for i, p in enumerate(probs):
        pos = (F.col("_n") - F.lit(1)) * F.lit(float(p))
        lo, hi = F.floor(pos), F.ceil(pos)
        at_lo = (F.col("start") <= lo) & (lo < F.col("end"))
        at_hi = (F.col("start") <= hi) & (hi < F.col("end"))
        wanted += [at_lo, at_hi]
        aggs += [F.max(F.when(at_lo, F.col(value))).cast("double").alias(f"_lo{i}"),
                 F.max(F.when(at_hi, F.col(value))).cast("double").alias(f"_hi{i}"),
                 F.max(pos - lo).alias(f"_frac{i}")]
    any_wanted = wanted[0]
    for w in wanted[1:]:
        any_wanted = any_wanted | w
    picked = with_n.where(any_wanted).agg(*aggs)
    return picked.select(*[
        (F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_frac{i}"))
        .alias(f"q{i}") for i in range(len(probs))])


def exact_quantiles_by_column(df: DataFrame, columns: list[str], probs: list[float],
                              partitions: int | None = None) -> DataFrame:
    """One row with ``<column>_q<i>`` for each column: exact quantiles of several columns in one pass.

    The columns are unpivoted to (column, value) and share one grouped
    position computation; values are compared as doubles.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("_column"), F.col(c).cast("double").alias("_value"))
        for c in columns])).alias("_p")).select("_p._column", "_p._value")
    counts = (pairs.where(F.col("_value").isNotNull()).groupBy("_column", "_value")
              .agg(F.count(F.lit(1)).alias("_count")))
    pos = positions_within(counts, ["_column"], "_value", "_count", partitions)
    sizes = counts.groupBy("_column").agg(F.sum("_count").alias("_n"))
    pos = pos.join(F.broadcast(sizes), "_column")
    aggs, wanted = [], None
    for i, p in enumerate(probs):
        at_pos = (F.col("_n") - F.lit(1)) * F.lit(float(p))
        lo, hi = F.floor(at_pos), F.ceil(at_pos)
        at_lo = (F.col("start") <= lo) & (lo < F.col("end"))
        at_hi = (F.col("start") <= hi) & (hi < F.col("end"))
        either = at_lo | at_hi
        wanted = either if wanted is None else wanted | either
        aggs.append((F.max(F.when(at_lo, F.col("_value")))
                     + (F.max(F.when(at_hi, F.col("_value"))) - F.max(F.when(at_lo, F.col("_value"))))
                     * F.max(at_pos - lo)).alias(f"q{i}"))
    per_column = pos.where(wanted).groupBy("_column").agg(*aggs)
    return per_column.agg(*[
        F.max(F.when(F.col("_column") == c, F.col(f"q{i}"))).alias(f"{c}_q{i}")
        for c in columns for i in range(len(probs))])


def bin_by_edges(value: Column, edges: list[Column]) -> Column:
    """1 + number of edges strictly below the value: equal values share a bin."""
    total = F.lit(1)
    for edge in edges:
        total = total + F.when(edge < value, 1).otherwise(0)
    return total.cast("int")


def positions_within(counts: DataFrame, groups: list[str], value: str, weight: str,
                     partitions: int | None = None) -> DataFrame:
    """Add ``start`` and ``end``: the 0-based position range of each value within its group.

    ``counts`` has one row per (groups, value) with a non-negative ``weight``
    (how many times the value occurs). Rows are range-partitioned on
    (groups, value); per-partition group totals (at most partitions + groups
    rows) give the offsets, so no group is gathered in one task.
    """
    ranged = pin(_by_range(counts, partitions, *groups, value)
                 .withColumn(_PART, F.spark_partition_id()))
    sizes = ranged.groupBy(_PART, *groups).agg(F.sum(weight).alias("_size"))
    before = (Window.partitionBy(*groups).orderBy(_PART)
              .rowsBetween(Window.unboundedPreceding, -1)) if groups else \
        Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, *groups, F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .cast("long").alias("_offset"))
    running = (Window.partitionBy(_PART, *groups).orderBy(value)
               .rowsBetween(Window.unboundedPreceding, 0))
    return (join_null_safe(ranged.withColumn("_within", F.sum(weight).over(running)),
                           F.broadcast(offsets), [_PART, *groups])
            .withColumn("start", F.col("_offset") + F.col("_within") - F.col(weight))
            .withColumn("end", F.col("_offset") + F.col("_within"))
            .drop(_PART, "_offset", "_within"))
