"""Lifecycle-event and failure-report jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import environments as env
from vitrine.operators import evidence as ev
from vitrine.operators import history as ops
from vitrine.session import materialize, work_dir
from vitrine.sources.tables import read_table

NOW = "2026-07-01T00:00:00Z"


def _events(spark, root):
    return read_table(spark, root, "lifecycle_events")


def _reports(spark, root):
    return read_table(spark, root, "failure_reports")


def event_timeline(spark: SparkSession, root: str) -> DataFrame:
    return ops.event_timeline(_events(spark, root), last=20)


def environments_touching(spark: SparkSession, root: str) -> DataFrame:
    return ops.environments_touching(_events(spark, root), "db/migrations/")


def suite_flakiness(spark: SparkSession, root: str) -> DataFrame:
    return ops.suite_flakiness(_events(spark, root), last=10, threshold=0.3, penalty=10)


def environment_expiry(spark: SparkSession, root: str) -> DataFrame:
    return ops.environment_expiry(_events(spark, root), ttl="48h", now=NOW)


def reconcile_cycles(spark: SparkSession, root: str) -> DataFrame:
    return ops.reconcile_cycles(_events(spark, root))


def environment_activity(spark: SparkSession, root: str) -> DataFrame:
    return ops.environment_activity(_events(spark, root))


def retention_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Write the live rows as new tables and the expired rows to an archive; list each id's state."""
    out = work_dir(spark, "retention")
    events = ops.distinct_events(_events(spark, root))
    live_e, old_e = ops.expire(events, "occurred_at", ops.DEFAULT_TTLS["lifecycle_events"], NOW)
    live_r, old_r = ops.expire(_reports(spark, root), "created_at", ops.DEFAULT_TTLS["failure_reports"], NOW)
    for name, df in (("live/lifecycle_events", live_e), ("archive/lifecycle_events", old_e),
                     ("live/failure_reports", live_r), ("archive/failure_reports", old_r)):
        df.write.parquet(f"{out}/{name}")

    def ids(path, table, col, expired):
        return spark.read.parquet(f"{out}/{path}").select(
            F.lit(table).alias("table_name"), F.col(col).alias("id"), F.lit(expired).alias("expired")
        )

    return (
        ids("live/lifecycle_events", "lifecycle_events", "event_id", False)
        .unionByName(ids("archive/lifecycle_events", "lifecycle_events", "event_id", True))
        .unionByName(ids("live/failure_reports", "failure_reports", "report_id", False))
        .unionByName(ids("archive/failure_reports", "failure_reports", "report_id", True))
    )


def evidence_assembly(spark: SparkSession, root: str) -> DataFrame:
    """Assemble the evidence of every report and write it as a table."""
    out = f"{work_dir(spark, 'evidence')}/evidence"
    ev.assemble_evidence(ev.evidence_items(_reports(spark, root))).write.parquet(out)
    return spark.read.parquet(out)


def filter_evidence(spark: SparkSession, root: str) -> DataFrame:
    items = ev.evidence_items(_reports(spark, root))
    return ev.filter_evidence(items, level="C3").select("report_id", "position", "id", "type", "relevance")


def check_grounding(spark: SparkSession, root: str) -> DataFrame:
    return ev.check_grounding(_reports(spark, root), mode="grounded")


def provenance_edges(spark: SparkSession, root: str) -> DataFrame:
    return ev.provenance_edges(_reports(spark, root), level="C5")


def failure_clusters(spark: SparkSession, root: str) -> DataFrame:
    return ev.failure_clusters(_reports(spark, root))


def diagnosis_summary(spark: SparkSession, root: str) -> DataFrame:
    return ev.diagnosis_summary(_reports(spark, root))


def redaction_audit(spark: SparkSession, root: str) -> DataFrame:
    """Count exposed secrets per report and source; also writes the list of the items that show one."""
    items = ev.evidence_items(_reports(spark, root))
    ev.exposed_items(items).write.parquet(f"{work_dir(spark, 'exposed-evidence')}/items")
    return ev.redaction_audit(items)


def readiness_times(spark: SparkSession, root: str) -> DataFrame:
    """Times of every cycle and suite; also writes their median and 90th percentile."""
    times = materialize(ops.readiness_times(_events(spark, root)), "readiness-times")
    ops.readiness_quantiles(times).write.parquet(f"{work_dir(spark, 'readiness-quantiles')}/quantiles")
    return times


def environment_cost(spark: SparkSession, root: str) -> DataFrame:
    return env.environment_cost(read_table(spark, root, "previews"), NOW)


def environment_capacity(spark: SparkSession, root: str) -> DataFrame:
    return env.environment_capacity(read_table(spark, root, "previews"), NOW)


def failure_report_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the evidence of a failure report for every failed test run."""
    tables = [read_table(spark, root, t) for t in ("test_runs", "pull_requests", "lifecycle_events")]
    return materialize(ev.build_evidence(*tables), "failure-reports")


def diagnosis_lineage(spark: SparkSession, root: str) -> DataFrame:
    return ev.diagnosis_lineage(_reports(spark, root))


def preview_teardown(spark: SparkSession, root: str) -> DataFrame:
    """Say which records go with their environments, and write the three tables without them."""
    kept, verdicts = env.preview_teardown(*(read_table(spark, root, t) for t in ("previews", "test_plans", "test_runs", "lifecycle_events")))
    out = work_dir(spark, "preview-teardown")
    for name, table in kept.items():
        table.write.parquet(f"{out}/{name}")
    return verdicts
