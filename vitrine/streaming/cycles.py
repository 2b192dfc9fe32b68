"""Reconcile cycles that miss their provisioning deadline, kept current while events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.streaming import published
from vitrine.streaming.events import read_event_stream

CYCLE = ["environment", "correlation_id"]


def provisioning_times(events: DataFrame, deadline_minutes: int = 15) -> DataFrame:
    """Per cycle when it was provisioned, when it was ready after that, and whether that took longer than the deadline.

    The state of a cycle is its earliest provisioning and all distinct times at
    which it was ready: a late event can move the start back, so that an
    earlier ready time counts after all. Both take a repeated event without a
    change, so no event ids are kept. Cycles that were never provisioned are
    left out.
    """
    known = events.filter(F.col("correlation_id").isNotNull() & F.col("type").isin("Provisioned", "Ready"))
    times = known.groupBy(*CYCLE).agg(
        F.min(F.when(F.col("type") == "Provisioned", F.col("occurred_at"))).alias("provisioned_at"),
        F.collect_set(F.when(F.col("type") == "Ready", F.col("occurred_at"))).alias("ready"),
    ).filter("provisioned_at is not null")
    ready = F.array_min(F.filter("ready", lambda t: t >= F.col("provisioned_at")))
    times = times.select(*CYCLE, "provisioned_at", ready.alias("ready_at"))
    late = F.unix_micros("ready_at") - F.unix_micros("provisioned_at") > F.lit(deadline_minutes * 60_000_000)
    return times.withColumn("timed_out", F.coalesce(late, F.lit(True)))


def run_provisioning_watch(
    spark: SparkSession, source: str, sink: str, checkpoint: str, deadline_minutes: int = 15, max_files_per_trigger: int | None = 100, trigger: dict | None = None
) -> StreamingQuery:
    """Publish the cycles that each batch of events changed; resumes from ``checkpoint``."""
    times = provisioning_times(read_event_stream(spark, source, max_files_per_trigger), deadline_minutes)
    writer = times.writeStream.foreachBatch(published.publisher(sink, CYCLE)).option("checkpointLocation", checkpoint).outputMode("update")
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()


def current_provisioning(spark: SparkSession, sink: str) -> DataFrame | None:
    """The latest result of every cycle."""
    return published.current(spark, sink, CYCLE)
