"""Clickstream streams: hourly event counts and the visit funnel.

Hourly counts drop repeated event_ids with Spark's streaming deduplication
(the seen ids live in the state store, RocksDB on clusters) and keep the
per-hour totals as a complete-mode aggregate, rewritten whole each batch
(a few rows per hour). The funnel keeps per-visit stage times as a
streaming aggregate in the state store and appends each revised visit's
deepest stage, so a late or out-of-order event revises only its own visit
and a batch that is replayed after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.calendar import utc_hour
from shoplens.operators.funnel import STAGES, funnel_from_counts, stage_number


def hourly_event_counts(events_stream: DataFrame) -> DataFrame:
    """Distinct events per (UTC hour, event_type) of a stream of events."""
    return (events_stream.dropDuplicates(["event_id"])
            .groupBy(utc_hour(F.col("event_ts")).alias("window_start"), "event_type")
            .agg(F.count(F.lit(1)).alias("events")))


def start_event_counts(events_stream: DataFrame, out: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Maintain the hourly counts table at ``out``."""
    writer = (hourly_event_counts(events_stream).writeStream.outputMode("complete")
              .foreachBatch(lambda df, epoch: df.write.mode("overwrite").parquet(out))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def visit_stage_times(events_stream: DataFrame) -> DataFrame:
    """Per visit: the earliest page_view time t1 and the distinct times of each later stage.

    A streaming aggregate: the state store keeps these per visit between
    batches, and each task combines its own events before the shuffle, so
    repeated deliveries and a busy visit collapse map-side.
    """
    staged = (events_stream
              .select("session_id", stage_number(F.col("event_type")).alias("stage_no"),
                      F.unix_micros("event_ts").alias("ts"))
              .where(F.col("stage_no").isNotNull()))
    return staged.groupBy("session_id").agg(
        F.min(F.when(F.col("stage_no") == 1, F.col("ts"))).alias("t1"),
        *[F.collect_set(F.when(F.col("stage_no") == k, F.col("ts"))).alias(f"s{k}")
          for k in range(2, len(STAGES) + 1)])


def deepest_stage() -> Column:
    """Deepest stage reached from t1 and the stage time sets s2..s5.

    t_k is the earliest stage-k time at or after t_(k-1); the visit reaches
    the last stage whose time exists, 0 without a page_view.
    """
    prev = F.col("t1")
    reached = F.when(prev.isNotNull(), F.lit(1)).otherwise(F.lit(0))
    for k in range(2, len(STAGES) + 1):
        t_k = F.array_min(F.filter(F.col(f"s{k}"), lambda x: x >= prev))
        reached = F.when(t_k.isNotNull(), F.lit(k)).otherwise(reached)
        prev = t_k
    return reached.cast("int")


def visit_stages(events_stream: DataFrame) -> DataFrame:
    """Stream of (session_id, stage_reached) updates for visits with new funnel events."""
    return visit_stage_times(events_stream).select(
        "session_id", deepest_stage().alias("stage_reached"))


def write_visit_batch(batch: DataFrame, epoch_id: int, visits: str) -> None:
    """Write the deepest stages that a micro-batch revised to its own folder; a replay overwrites it."""
    batch.write.mode("overwrite").parquet(f"{visits.rstrip('/')}/batch={epoch_id}")


def read_visits(spark: SparkSession, visits: str) -> DataFrame:
    """(session_id, stage_reached) as of the newest batch that revised each visit."""
    return (spark.read.parquet(visits).groupBy("session_id")
            .agg(F.max_by("stage_reached", "batch").alias("stage_reached")))


def start_session_funnel(events_stream: DataFrame, visits: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Maintain the visit table at ``visits`` from a stream of clickstream events."""
    writer = (visit_stages(events_stream).writeStream.outputMode("update")
              .foreachBatch(lambda df, epoch: write_visit_batch(df, epoch, visits))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def funnel_from_visits(spark: SparkSession, visits: str) -> DataFrame:
    """The five-row funnel from the visit table."""
    table = read_visits(spark, visits)
    counts = table.agg(*[F.count(F.when(F.col("stage_reached") >= k, True)).alias(f"c{k}")
                         for k in range(1, len(STAGES) + 1)])
    rows = counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("stage"), F.lit(k).alias("stage_no"),
                 F.col(f"c{k}").alias("sessions"))
        for k, name in enumerate(STAGES, start=1)])).alias("r")).select("r.*")
    return funnel_from_counts(rows)
