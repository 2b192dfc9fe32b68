"""Traces put together from spans that arrive one by one.

The services of a trace report their spans on their own. What has arrived of a
trace is published once none of its spans has arrived for a while; a span that
comes later still counts: it is published in its turn, and readers put the
parts of a trace together.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.operators.traces import MISSING, service_of, span_in_error
from vitrine.sources.schemas import PROCESSES, span_schema
from vitrine.streaming import published

# a span as it arrives: its place in the trace, the span and the processes of its trace as JSON
SPAN_SCHEMA = "trace_id string, position int, span string, processes string"
_PART = ["trace_id", "arrived_from"]


def span_facts(arrived: DataFrame) -> DataFrame:
    """``trace_id, position, service, start_us, end_us, error`` of every span that arrived."""
    fields = span_schema("startTime", "duration", "processID", "tags").elementType
    # exploding a one-element array keeps the span from being parsed once per fact
    parsed = arrived.select("trace_id", "position", F.from_json("processes", PROCESSES).alias("processes"), F.explode(F.array(F.from_json("span", fields))).alias("span"))
    span = F.col("span")
    start = F.coalesce(span["startTime"], F.lit(0))
    return parsed.select(
        "trace_id", "position", F.coalesce(service_of(span, F.col("processes")), F.lit(MISSING)).alias("service"), start.alias("start_us"),
        (start + F.coalesce(span["duration"], F.lit(0))).alias("end_us"), F.coalesce(span_in_error(span), F.lit(False)).alias("error"),
    )


def assembled_traces(arrived: DataFrame, quiet_seconds: float = 30) -> DataFrame:
    """What arrived of each trace, whenever no span of it has arrived for ``quiet_seconds``.

    Spans that follow each other closely make one session of their trace; its
    state is the places of its spans, their services and three figures, and
    goes once the session is over. Sessions also end while no span arrives at
    all, since a clock ticks in the same stream (rows with ``tick`` set). The
    machine's clock must not be set back by more than ``quiet_seconds``.
    """
    spans = span_facts(arrived).withColumn("tick", F.lit(False))
    clock = arrived.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).load().select(F.lit(True).alias("tick"))
    timed = spans.unionByName(clock, allowMissingColumns=True).withColumn("arrived", F.current_timestamp()).withWatermark("arrived", "0 seconds")
    session = F.session_window("arrived", f"{int(1000 * quiet_seconds)} milliseconds").alias("session")
    return timed.groupBy("tick", "trace_id", session).agg(
        F.collect_set("position").alias("positions"), F.collect_set("service").alias("services"),
        F.min("start_us").alias("start_us"), F.max("end_us").alias("end_us"), F.bool_or("error").alias("has_error"),
    ).withColumn("arrived_from", F.col("session.start")).drop("session")


def run_trace_assembly(
    spark: SparkSession, source: str, sink: str, checkpoint: str, quiet_seconds: float = 30, max_files_per_trigger: int | None = 100, trigger: dict | None = None
) -> StreamingQuery:
    """Publish traces as they fall quiet; resumes from ``checkpoint``."""
    reader = spark.readStream.schema(SPAN_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    traces = assembled_traces(reader.parquet(source), quiet_seconds)
    publish = published.publisher(sink, _PART)
    writer = traces.writeStream.foreachBatch(lambda batch, number: publish(batch.filter("not tick").drop("tick"), number))
    return writer.option("checkpointLocation", checkpoint).outputMode("append").trigger(**(trigger or {"processingTime": "1 second"})).start()


def _spans_read(batch) -> int:
    return sum(source["numInputRows"] for source in batch["sources"] if source["description"].startswith("FileStreamSource"))


def wait_until_quiet(query: StreamingQuery, quiet_seconds: float = 30) -> None:
    """Block until all spans that have arrived are read and their traces published.

    Batches go on to run with the clock alone; the first one whose watermark
    lies ``quiet_seconds`` after the last span publishes what still waits.
    """
    last = dt.datetime.now(dt.timezone.utc)
    while query.isActive:
        batches = query.recentProgress
        last = max([last, *(dt.datetime.fromisoformat(b["eventTime"]["max"]) for b in batches if _spans_read(b))])
        if batches and not _spans_read(batches[-1]):
            watermark = dt.datetime.fromisoformat(batches[-1]["eventTime"]["watermark"])
            if (watermark - last).total_seconds() > quiet_seconds:
                return
        time.sleep(0.05)
    if query.exception():
        raise query.exception()


def current_traces(spark: SparkSession, sink: str) -> DataFrame | None:
    """One summary of every published trace, over all that has been published of it."""
    parts = published.current(spark, sink, _PART)
    if parts is None:
        return None

    def distinct(column: str) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_list(column)))).cast("long")

    return parts.groupBy("trace_id").agg(
        distinct("positions").alias("span_count"), F.min("start_us").alias("start_us"), F.max("end_us").alias("end_us"),
        distinct("services").alias("services"), F.bool_or("has_error").alias("has_error"),
    )
