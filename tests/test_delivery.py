"""Reports on pull requests, environments, service calls and redaction."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from vitrine.operators import environments, evidence, traces
from vitrine.operators import results as results_ops
from vitrine.plans import history, results
from vitrine.plans import traces as trace_jobs


def test_report_comment(spark):
    report = spark.createDataFrame(
        [(1, 5, "smoke", "Failed", 2, 1), (1, 5, "a|b", "Skipped", 0, 0)], "pr_number long, run_id long, suite string, status string, passed long, failed long"
    )
    (row,) = results_ops.report_comments(report, "<!-- mark -->").collect()
    assert row.body.split("\n") == [
        "<!-- mark -->", "| Suite | Status | Passed | Failed |", "|---|---|---|---|", "| a\\|b | Skipped | 0 | 0 |", "| smoke | Failed | 2 | 1 |"
    ]


def test_service_dependencies(spark, sf001):
    calls = defaultdict(lambda: [0, set(), 0])
    for trace in {r["traceID"]: r for r in pq.read_table(os.path.join(sf001, "traces.parquet")).to_pylist()}.values():
        spans, processes = json.loads(trace["spans"]) or [], json.loads(trace["processes"]) or {}
        service = [(processes.get(s.get("processID")) or {}).get("serviceName") or "?" for s in spans]
        for s, callee in zip(spans, service, strict=True):
            parents = [r["spanID"] for r in s.get("references") or [] if r["refType"] == "CHILD_OF"][:1]
            caller = next((service[i] for i, p in enumerate(spans) if [p["spanID"]] == parents), callee)
            if caller != callee:
                entry = calls[caller, callee]
                entry[0] += 1
                entry[1].add(trace["traceID"])
                entry[2] += any(t["key"] == "error" and bool(json.loads(t["value"]) if isinstance(t["value"], str) else t["value"]) for t in s.get("tags") or [])
    got = {(r.caller, r.callee): (r.calls, r.traces, r.error_calls) for r in trace_jobs.service_dependencies(spark, sf001).collect()}
    assert got and got == {k: (n, len(t), e) for k, (n, t, e) in calls.items()}


def test_parent_is_the_first_span_with_the_id(spark):
    spans = [{"spanID": "a", "processID": "p"}, {"spanID": "a", "processID": "q"},
             {"spanID": "b", "processID": "q", "references": [{"refType": "FOLLOWS_FROM", "spanID": "x"}, {"refType": "CHILD_OF", "spanID": "a"}]}]
    row = ("t", json.dumps(spans), json.dumps({"p": {"serviceName": "front"}, "q": {"serviceName": "back"}}))
    df = spark.createDataFrame([row, row], "traceID string, spans string, processes string")
    assert [tuple(r) for r in traces.service_dependencies(df).collect()] == [("front", "back", 1, 1, 0)]


@pytest.mark.parametrize("message, exposed", [  # secrets made up for the test
    ("PASSWORD=abc", True), ("password= abc", False), ("password=[REDACTED] x", False), ("password=[redacted]", True),
    ("auth bearer t0ken", True), ("Bearer [REDACTED]", False), ("postgres://u:p@ss@db/x", True), ("redis://:pw@cache", True),
    ("postgres://u:[REDACTED]@db/x", False), ("http://shop:8080/x?mail=a@b.c", False), ("http://shop:8080 a@b", False),
    ("password=[REDACTED] then Bearer abc", True), (None, False),
])
def test_redaction_audit(spark, message, exposed):
    items = spark.createDataFrame([(1, 0, "PodLog", "s", message, True)], "report_id long, position int, type string, source string, message string, redacted boolean")
    assert [tuple(r) for r in evidence.redaction_audit(items).collect()] == [(1, "s", 1, 1, int(exposed))]
    assert evidence.exposed_items(items).count() == int(exposed)


def test_build_evidence(spark):
    # runs, a patch and events made up for the test, with an invented password
    end = dt.datetime(2026, 3, 8, 12, tzinfo=dt.timezone.utc)
    failed = json.dumps([{"suite": "e2e", "name": None, "status": "Failed", "logs_url": None}, {"suite": "e2e", "name": "x", "status": "Succeeded"}])
    runs = spark.createDataFrame(
        [(1, 7, "abc", end, failed), (2, 7, "gone", end, failed), (3, 7, "abc", None, failed), (4, 7, "abc", end, "[]")],
        "run_id long, pr_number long, commit_sha string, finished_at timestamp, results string")
    pushes = spark.createDataFrame([(7, '{"sha": "abc"}', json.dumps([{"filename": "a.py", "patch": "+password=hunter2"}]))], "number long, head string, files string")
    week = dt.timedelta(days=7)
    events = spark.createDataFrame(
        [("preview-pr-7", "Error", "late", end + dt.timedelta(seconds=1)), ("preview-pr-7", "Error", "first", end - week), ("preview-pr-7", "Error", "first", end),
         ("preview-pr-7", "Error", "early", end - week - dt.timedelta(seconds=1)), ("preview-pr-70", "Error", "other", end)],
        "environment string, type string, message string, occurred_at timestamp")
    rows = evidence.build_evidence(runs, pushes, events).collect()
    shared = [("TestResult", "test-runner", "e2e/", ""), ("ReconcileEvent", "env-controller", "Error", "first")]
    want = {(run, *item) for run in (1, 2) for item in shared} | {(1, "ChangedFile", "git", "file:a.py", "+password=[REDACTED]")}
    assert len(rows) == len(want) and {(r.run_id, r.type, r.source, r.resource, r.message) for r in rows} == want
    assert all(r.id == hashlib.sha256("\n".join(r[2:]).encode()).hexdigest() for r in rows)


def test_built_evidence_shows_no_secret(spark, sf001):
    rows = history.failure_report_build(spark, sf001)
    assert rows.count() > 0 and rows.filter(rows["message"].rlike(evidence.EXPOSED)).count() == 0
