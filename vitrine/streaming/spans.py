"""Continuous trace intake: flatten arriving traces into an appended span table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vitrine.operators.traces import read_spans

TRACE_SCHEMA = "traceID string, spans string, processes string, warnings array<string>"
SPAN_COLUMNS = ["trace_id", "position", "span_id", "service", "operation", "start_us", "duration_us"]


def span_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Spans of every distinct trace arriving under ``source``; a trace delivered again adds nothing."""
    reader = spark.readStream.schema(TRACE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return read_spans(reader.parquet(source)).select(*SPAN_COLUMNS)


def run_span_intake(spark: SparkSession, source: str, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append spans to a parquet table in about one-second batches; resumes from ``checkpoint``."""
    q = span_stream(spark, source).writeStream.format("parquet").option("path", sink)
    q = q.option("checkpointLocation", checkpoint).outputMode("append")
    return q.trigger(**(trigger or {"processingTime": "1 second"})).start()
