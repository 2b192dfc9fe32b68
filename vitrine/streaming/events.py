"""Live lifecycle-event log: filtered watch and per-environment flakiness."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vitrine.operators.history import filter_events

EVENT_SCHEMA = (
    "event_id bigint, environment string, type string, test_suite string, outcome string, message string, "
    "file_patterns array<string>, occurred_at timestamp, correlation_id string"
)
WATCH_COLUMNS = ["event_id", "environment", "occurred_at", "outcome", "message", "correlation_id"]


def read_event_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def watch_events(stream: DataFrame, type: str | None = None, suite: str | None = None, correlation_id: str | None = None) -> DataFrame:
    """Events that pass the timeline filters, each event id emitted once however late or often it arrives.

    De-duplication keeps one state entry per emitted event id; there is no
    watermark, because a late copy must still be recognised.
    """
    kept = filter_events(stream, type, suite, correlation_id)
    return kept.dropDuplicates(["event_id"]).select(*WATCH_COLUMNS)


def run_event_watch(spark: SparkSession, source: str, sink: str, checkpoint: str, type: str | None = "Error",
                    trigger: dict | None = None) -> StreamingQuery:
    """Append matching events to a parquet sink; resumes from ``checkpoint`` without repeats."""
    out = watch_events(read_event_stream(spark, source), type=type)
    writer = out.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()


FLAKY_STATE = "occurred_at timestamp, event_id bigint, type string, test_suite string, outcome string"
FLAKY_OUTPUT = "environment string, test_suite string, passed bigint, failed bigint, fail_rate double, penalty int, live boolean"


def _latest_flakiness(last: int, threshold: float, penalty: int):
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (environment,) = key
        cols = ["occurred_at", "event_id", "type", "test_suite", "outcome"]
        if state.exists:
            (rows,) = state.get
            kept = pd.DataFrame(list(rows), columns=cols) if rows else pd.DataFrame(columns=cols)
        else:
            kept = pd.DataFrame(columns=cols)
        for pdf in batches:
            merged = pdf[cols] if kept.empty else pd.concat([kept, pdf[cols]], ignore_index=True)
            kept = merged.drop_duplicates("event_id").sort_values(["occurred_at", "event_id"]).tail(last)
        state.update((kept.to_dict("records") if len(kept) else [],))
        finished = kept[kept["type"] == "TestFinished"]
        if finished.empty:
            # an explicit empty marker, so the environment's earlier tally stops being current
            yield pd.DataFrame([{"environment": environment, "test_suite": None, "passed": 0, "failed": 0,
                                 "fail_rate": None, "penalty": 0, "live": False}])[FLAKY_OUTPUT_COLS]
            return
        ok = finished["outcome"].eq("Succeeded")
        tally = (
            pd.DataFrame({"test_suite": finished["test_suite"], "passed": ok.astype("int64"), "failed": (~ok).astype("int64")})
            .groupby("test_suite", dropna=False, sort=False).sum().reset_index()
        )
        tally["fail_rate"] = tally["failed"] / (tally["passed"] + tally["failed"])
        tally["penalty"] = (tally["fail_rate"] > threshold).astype("int32") * penalty
        tally.insert(0, "environment", environment)
        tally["live"] = True
        yield tally[FLAKY_OUTPUT_COLS]

    return update


FLAKY_OUTPUT_COLS = ["environment", "test_suite", "passed", "failed", "fail_rate", "penalty", "live"]


def flakiness_updates(stream: DataFrame, last: int = 10, threshold: float = 0.3, penalty: int = 10) -> DataFrame:
    """Per environment, its suite flakiness after each batch that touched it.

    The state of an environment is its ``last`` latest distinct events, so it
    stays bounded however many events arrive; a late event can push an older
    one out. State never times out.
    """
    state_schema = f"rows array<struct<{FLAKY_STATE.replace(' timestamp', ':timestamp').replace(' bigint', ':bigint').replace(' string', ':string')}>>"
    return stream.groupBy("environment").applyInPandasWithState(
        _latest_flakiness(last, threshold, penalty), FLAKY_OUTPUT, state_schema, "update", GroupStateTimeout.NoTimeout
    )


def publish_batches(sink: str):
    """A foreachBatch writer that stores each batch's rows under its batch id (idempotent on retry)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return write


def current_flakiness(spark: SparkSession, sink: str) -> DataFrame:
    """The published table: for each environment the rows of its latest batch.

    The latest batch per environment is a partially aggregated maximum, joined back.
    """
    pub = spark.read.parquet(sink)
    latest = pub.groupBy("environment").agg(F.max("batch_id").alias("batch_id"))
    return pub.join(latest, ["environment", "batch_id"]).filter(F.col("live")).drop("batch_id", "live")


def run_flakiness(spark: SparkSession, source: str, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep suite flakiness current per environment while events stream in."""
    updates = flakiness_updates(read_event_stream(spark, source))
    writer = updates.writeStream.foreachBatch(publish_batches(sink)).option("checkpointLocation", checkpoint).outputMode("update")
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()
