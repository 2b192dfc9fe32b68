"""Lifecycle-event history of preview environments.

The event log is append-only and may deliver an event twice; rows that share
an ``event_id`` are copies, so every report first keeps one row per id. Per
environment "latest N" cuts use a group-limited window, which trims each
task's rows to N per environment before the shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.ordering import positions, top_positions
from vitrine.functions.timeutil import duration_seconds, duration_seconds_col, instant_lit

EVENT_COLUMNS = ["environment", "position", "event_id", "occurred_at", "type", "test_suite", "outcome", "message"]


def distinct_events(events: DataFrame) -> DataFrame:
    return events.dropDuplicates(["event_id"])


def filter_events(events: DataFrame, type: str | None = None, suite: str | None = None, correlation_id: str | None = None) -> DataFrame:
    """Keep events whose type, suite and cycle equal the given values (unset: no filter)."""
    out = events
    for col, value in (("type", type), ("test_suite", suite), ("correlation_id", correlation_id)):
        if value is not None:
            out = out.filter(F.col(col) == F.lit(value))
    return out


def event_timeline(
    events: DataFrame,
    type: str | None = None,
    suite: str | None = None,
    correlation_id: str | None = None,
    last: int | None = 20,
) -> DataFrame:
    """The latest ``last`` events of each environment, numbered in time order."""
    # copies of an event are identical, so filtering first is equivalent and reaches the scan
    ev = distinct_events(filter_events(events, type, suite, correlation_id))
    newest_first = [F.col("occurred_at").desc(), F.col("event_id").desc()]
    if last is None:
        # every event: numbered by ranges, so a hot environment is numbered by many tasks
        return positions(ev, [F.col("occurred_at").asc_nulls_last(), F.col("event_id").asc()], partition_by=["environment"]).select(*EVENT_COLUMNS)
    kept = top_positions(ev, newest_first, last, partition_by=["environment"], name="_from_end")
    n = F.count(F.lit(1)).over(Window.partitionBy("environment"))
    return kept.withColumn("position", (n - F.col("_from_end") + 1).cast("int")).select(*EVENT_COLUMNS)


def environments_touching(events: DataFrame, pattern: str) -> DataFrame:
    """Environments with events whose file list contains ``pattern`` exactly."""
    ev = distinct_events(events.filter(F.coalesce(F.array_contains("file_patterns", F.lit(pattern)), F.lit(False))))
    return ev.groupBy("environment").agg(
        F.count(F.lit(1)).alias("matching_events"), F.min("occurred_at").alias("first_at"), F.max("occurred_at").alias("last_at")
    )


def suite_flakiness(events: DataFrame, last: int = 10, threshold: float = 0.3, penalty: int = 10) -> DataFrame:
    """Fail rate per environment and suite over each environment's ``last`` events.

    The cut is taken first, then only ``TestFinished`` events are kept; an
    outcome other than exactly ``Succeeded`` is a failure.
    """
    ev = distinct_events(events)
    kept = top_positions(ev, [F.col("occurred_at").desc(), F.col("event_id").desc()], last, partition_by=["environment"], name="_r")
    return flakiness_from_window(kept, threshold, penalty)


def flakiness_from_window(kept: DataFrame, threshold: float = 0.3, penalty: int = 10) -> DataFrame:
    """Tally an environment's kept events into per-suite pass/fail and penalties."""
    finished = kept.filter(F.col("type") == "TestFinished")
    passed = F.coalesce(F.col("outcome") == F.lit("Succeeded"), F.lit(False))
    agg = finished.groupBy("environment", "test_suite").agg(
        F.count_if(passed).alias("passed"), F.count_if(~passed).alias("failed")
    )
    rate = F.col("failed") / (F.col("passed") + F.col("failed"))
    return agg.select(
        "environment", "test_suite", "passed", "failed", rate.alias("fail_rate"),
        F.when(rate > F.lit(threshold), F.lit(penalty)).otherwise(F.lit(0)).cast("int").alias("penalty"),
    )


def confidence_loss(flakiness: DataFrame) -> DataFrame:
    """Total confidence points lost per environment."""
    return flakiness.groupBy("environment").agg(F.sum("penalty").cast("long").alias("confidence_loss"))


DEFAULT_TTLS = {"lifecycle_events": "7d", "failure_reports": "30d", "environments": "48h"}


def expire(df: DataFrame, time_col: str, ttl: str | Column, now: str | datetime) -> tuple[DataFrame, DataFrame]:
    """Split rows into (live, expired): expired when time + ttl is strictly before ``now``.

    ``ttl`` is a duration such as ``7d`` or ``48h``, or a column of per-row
    ``<n>h`` / ``<n>m`` strings (a malformed one never expires).
    """
    now_us = F.unix_micros(instant_lit(now))
    ttl_us = F.lit(duration_seconds(ttl) * 1_000_000) if isinstance(ttl, str) else duration_seconds_col(ttl) * 1_000_000
    expired = F.coalesce(F.unix_micros(F.col(time_col)) + ttl_us < now_us, F.lit(False))
    flagged = df.withColumn("_expired", expired)
    return flagged.filter(~F.col("_expired")).drop("_expired"), flagged.filter(F.col("_expired")).drop("_expired")


def environment_expiry(events: DataFrame, ttl: str, now: str | datetime) -> DataFrame:
    """When each provisioned environment reaches its time-to-live."""
    ev = distinct_events(events)
    agg = ev.groupBy("environment").agg(
        F.min(F.when(F.col("type") == "Provisioned", F.col("occurred_at"))).alias("provisioned_at"),
        F.max("occurred_at").alias("last_event_at"),
    ).filter(F.col("provisioned_at").isNotNull())
    expires = F.timestamp_micros(F.unix_micros("provisioned_at") + F.lit(duration_seconds(ttl) * 1_000_000))
    return agg.select(
        "environment", "provisioned_at", expires.alias("expires_at"),
        (F.unix_micros(expires) < F.unix_micros(instant_lit(now))).alias("expired"), "last_event_at",
    )


def reconcile_cycles(events: DataFrame) -> DataFrame:
    """Per reconcile cycle (environment, correlation_id): span, events, errors and tests."""
    ev = distinct_events(events.filter(F.col("correlation_id").isNotNull()))
    finished = F.col("type") == "TestFinished"
    agg = ev.groupBy("environment", "correlation_id").agg(
        F.count(F.lit(1)).alias("events"), F.min("occurred_at").alias("first_at"), F.max("occurred_at").alias("last_at"),
        F.count_if(F.col("type") == "Error").alias("errors"),
        F.count_if(finished).alias("tests_finished"),
        F.count_if(finished & ~F.coalesce(F.col("outcome") == "Succeeded", F.lit(False))).alias("tests_failed"),
        F.bool_or(F.col("type") == "Ready").alias("ready"),
    )
    seconds = (F.unix_micros("last_at") - F.unix_micros("first_at")) / F.lit(1_000_000.0)
    return agg.select(
        "environment", "correlation_id", "events", "first_at", "last_at", seconds.alias("seconds"),
        "errors", "tests_finished", "tests_failed", "ready",
    )


def environment_activity(events: DataFrame) -> DataFrame:
    """Per environment: events by type, reconcile cycles, first and last activity."""
    ev = distinct_events(events)
    counts = {
        "provisioned": "Provisioned", "test_started": "TestStarted", "test_finished": "TestFinished",
        "errors": "Error", "ready": "Ready",
    }
    return ev.groupBy("environment").agg(
        F.count(F.lit(1)).alias("events"),
        *[F.count_if(F.col("type") == t).alias(name) for name, t in counts.items()],
        F.count_distinct("correlation_id").alias("cycles"),
        F.min("occurred_at").alias("first_at"), F.max("occurred_at").alias("last_at"),
    )


def readiness_times(events: DataFrame) -> DataFrame:
    """How long each reconcile cycle took from provisioned to ready (suite null), and each of its suites from start to finish.

    The end is the earliest one that is not before the earliest start. Only
    minima are taken, so copies of an event change nothing.
    """
    kind = F.col("type")
    whole, tests = kind.isin("Provisioned", "Ready"), kind.isin("TestStarted", "TestFinished")
    at = events.filter(F.col("correlation_id").isNotNull() & (whole | (tests & F.col("test_suite").isNotNull()))).select(
        "environment", "correlation_id", F.when(tests, F.col("test_suite")).alias("suite"), "occurred_at", kind.isin("Provisioned", "TestStarted").alias("_starts")
    )
    key = ["environment", "correlation_id", "suite"]
    started = F.min(F.when(F.col("_starts"), F.col("occurred_at"))).over(Window.partitionBy(*key))
    ends = at.withColumn("started_at", started).filter(~F.col("_starts") & (F.col("occurred_at") >= F.col("started_at")))
    seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1e6)
    return ends.groupBy(*key, "started_at").agg(F.min("occurred_at").alias("ended_at")).withColumn("seconds", seconds)


def readiness_quantiles(times: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of :func:`readiness_times` per suite; suite null is provisioned to ready."""
    agg = times.groupBy("suite").agg(F.count(F.lit(1)).alias("cycles"), F.percentile_approx("seconds", [0.5, 0.9], accuracy).alias("q"))
    return agg.select("suite", "cycles", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


# Reference SQL (DuckDB dialect) over the raw event table, used by the tests.
_EVENTS = "(SELECT DISTINCT * FROM lifecycle_events)"

EVENT_TIMELINE_SQL = f"""
SELECT environment, CAST(n - r + 1 AS INTEGER) AS position, event_id, occurred_at, type, test_suite, outcome, message
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY environment ORDER BY occurred_at DESC, event_id DESC) AS r,
         LEAST(COUNT(*) OVER (PARTITION BY environment), 20) AS n
  FROM {_EVENTS}
) WHERE r <= 20
"""

ENVIRONMENTS_TOUCHING_SQL = f"""
SELECT environment, COUNT(*) AS matching_events, MIN(occurred_at) AS first_at, MAX(occurred_at) AS last_at
FROM {_EVENTS} WHERE list_contains(file_patterns, 'db/migrations/') GROUP BY environment
"""

SUITE_FLAKINESS_SQL = f"""
SELECT environment, test_suite, passed, failed, failed / (passed + failed) AS fail_rate,
       CAST(CASE WHEN failed / (passed + failed) > 0.3 THEN 10 ELSE 0 END AS INTEGER) AS penalty
FROM (
  SELECT environment, test_suite,
         COUNT(*) FILTER (WHERE outcome IS NOT DISTINCT FROM 'Succeeded') AS passed,
         COUNT(*) FILTER (WHERE outcome IS DISTINCT FROM 'Succeeded') AS failed
  FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY environment ORDER BY occurred_at DESC, event_id DESC) AS r FROM {_EVENTS}
  ) WHERE r <= 10 AND type = 'TestFinished'
  GROUP BY environment, test_suite
)
"""

ENVIRONMENT_EXPIRY_SQL = f"""
SELECT environment, provisioned_at, provisioned_at + INTERVAL 48 HOUR AS expires_at,
       provisioned_at + INTERVAL 48 HOUR < TIMESTAMPTZ '2026-07-01 00:00:00+00' AS expired, last_event_at
FROM (
  SELECT environment, MIN(occurred_at) FILTER (WHERE type = 'Provisioned') AS provisioned_at, MAX(occurred_at) AS last_event_at
  FROM {_EVENTS} GROUP BY environment
) WHERE provisioned_at IS NOT NULL
"""

RECONCILE_CYCLES_SQL = f"""
SELECT environment, correlation_id, COUNT(*) AS events, MIN(occurred_at) AS first_at, MAX(occurred_at) AS last_at,
       epoch_us(MAX(occurred_at)) / 1e6 - epoch_us(MIN(occurred_at)) / 1e6 AS seconds,
       COUNT(*) FILTER (WHERE type = 'Error') AS errors,
       COUNT(*) FILTER (WHERE type = 'TestFinished') AS tests_finished,
       COUNT(*) FILTER (WHERE type = 'TestFinished' AND outcome IS DISTINCT FROM 'Succeeded') AS tests_failed,
       bool_or(type = 'Ready') AS ready
FROM {_EVENTS} WHERE correlation_id IS NOT NULL GROUP BY environment, correlation_id
"""

ENVIRONMENT_ACTIVITY_SQL = f"""
SELECT environment, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE type = 'Provisioned') AS provisioned,
       COUNT(*) FILTER (WHERE type = 'TestStarted') AS test_started,
       COUNT(*) FILTER (WHERE type = 'TestFinished') AS test_finished,
       COUNT(*) FILTER (WHERE type = 'Error') AS errors,
       COUNT(*) FILTER (WHERE type = 'Ready') AS ready,
       COUNT(DISTINCT correlation_id) AS cycles, MIN(occurred_at) AS first_at, MAX(occurred_at) AS last_at
FROM {_EVENTS} GROUP BY environment
"""

READINESS_TIMES_SQL = """
WITH spans AS (
  SELECT environment, correlation_id, NULL AS suite, type = 'Provisioned' AS starts, occurred_at
  FROM lifecycle_events WHERE type IN ('Provisioned', 'Ready')
  UNION ALL
  SELECT environment, correlation_id, test_suite, type = 'TestStarted', occurred_at
  FROM lifecycle_events WHERE type IN ('TestStarted', 'TestFinished') AND test_suite IS NOT NULL
),
began AS (SELECT environment, correlation_id, suite, MIN(occurred_at) AS started_at FROM spans WHERE starts GROUP BY ALL)
SELECT b.environment, b.correlation_id, b.suite, started_at, MIN(occurred_at) AS ended_at,
       (epoch_us(MIN(occurred_at)) - epoch_us(started_at)) / 1e6 AS seconds
FROM began b JOIN spans s ON s.environment = b.environment AND s.correlation_id = b.correlation_id
  AND s.suite IS NOT DISTINCT FROM b.suite AND NOT starts AND occurred_at >= started_at
GROUP BY b.environment, b.correlation_id, b.suite, started_at
"""
