"""Lifecycle-event and failure-report operators against brute-force Python."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from vitrine.operators import evidence as evops
from vitrine.operators import history as ops
from vitrine.plans import history as jobs

NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def events(sf001):
    rows = pq.read_table(os.path.join(sf001, "lifecycle_events.parquet")).to_pylist()
    seen, out = set(), []
    for r in rows:
        if r["event_id"] not in seen:
            seen.add(r["event_id"])
            out.append(r)
    return out


@pytest.fixture(scope="module")
def reports(sf001):
    return pq.read_table(os.path.join(sf001, "failure_reports.parquet")).to_pylist()


def by_env(events):
    out = defaultdict(list)
    for e in events:
        out[e["environment"]].append(e)
    return out


def test_event_timeline(spark, sf001, events):
    want = {}
    for env, evs in by_env(events).items():
        kept = sorted(evs, key=lambda e: (e["occurred_at"], e["event_id"]))[-20:]
        for i, e in enumerate(kept, start=1):
            want[e["event_id"]] = (env, i)
    got = {r.event_id: (r.environment, r.position) for r in jobs.event_timeline(spark, sf001).collect()}
    assert got == want


def test_suite_flakiness(spark, sf001, events):
    want = {}
    for env, evs in by_env(events).items():
        kept = sorted(evs, key=lambda e: (e["occurred_at"], e["event_id"]))[-10:]
        tally = defaultdict(lambda: [0, 0])
        for e in kept:
            if e["type"] == "TestFinished":
                tally[e["test_suite"]][0 if e["outcome"] == "Succeeded" else 1] += 1
        for suite, (p, f) in tally.items():
            rate = f / (p + f)
            want[(env, suite)] = (p, f, 10 if rate > 0.3 else 0)
    got = {(r.environment, r.test_suite): (r.passed, r.failed, r.penalty) for r in jobs.suite_flakiness(spark, sf001).collect()}
    assert got == want


def test_flakiness_threshold(spark):
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

    def run(fails):
        rows = [(i, "env", "TestFinished", "s", "Failed:x" if i < fails else "Succeeded", t + dt.timedelta(minutes=i)) for i in range(10)]
        df = spark.createDataFrame(rows, "event_id bigint, environment string, type string, test_suite string, outcome string, occurred_at timestamp")
        return ops.suite_flakiness(df).collect()[0].penalty

    assert (run(3), run(4)) == (0, 10)


def test_touching_cycles_activity_expiry(spark, sf001, events):
    touch = defaultdict(list)
    cycles = defaultdict(list)
    for e in events:
        if e["file_patterns"] and "db/migrations/" in e["file_patterns"]:
            touch[e["environment"]].append(e["occurred_at"])
        if e["correlation_id"] is not None:
            cycles[(e["environment"], e["correlation_id"])].append(e)
    got = {r.environment: (r.matching_events, r.first_at, r.last_at) for r in jobs.environments_touching(spark, sf001).collect()}
    assert got == {k: (len(v), min(v).replace(tzinfo=None), max(v).replace(tzinfo=None)) for k, v in touch.items()}
    want_c = {}
    for k, evs in cycles.items():
        fin = [e for e in evs if e["type"] == "TestFinished"]
        want_c[k] = (len(evs), sum(e["type"] == "Error" for e in evs), len(fin),
                     sum(e["outcome"] != "Succeeded" for e in fin), any(e["type"] == "Ready" for e in evs))
    got_c = {(r.environment, r.correlation_id): (r.events, r.errors, r.tests_finished, r.tests_failed, r.ready)
             for r in jobs.reconcile_cycles(spark, sf001).collect()}
    assert got_c == want_c
    act = {r.environment: (r.events, r.provisioned, r.cycles) for r in jobs.environment_activity(spark, sf001).collect()}
    want_a = {env: (len(evs), sum(e["type"] == "Provisioned" for e in evs), len({e["correlation_id"] for e in evs} - {None}))
              for env, evs in by_env(events).items()}
    assert act == want_a
    exp = {r.environment: r.expired for r in jobs.environment_expiry(spark, sf001).collect()}
    want_e = {}
    for env, evs in by_env(events).items():
        prov = [e["occurred_at"] for e in evs if e["type"] == "Provisioned"]
        if prov:
            want_e[env] = min(prov) + dt.timedelta(hours=48) < NOW
    assert exp == want_e


def test_retention_sweep(spark, sf001, events, reports):
    want = {("lifecycle_events", e["event_id"]): e["occurred_at"] + dt.timedelta(days=7) < NOW for e in events}
    want.update({("failure_reports", r["report_id"]): r["created_at"] + dt.timedelta(days=30) < NOW for r in reports})
    got = {(r.table_name, r.id): r.expired for r in jobs.retention_sweep(spark, sf001).collect()}
    assert got == want


def test_per_row_ttl(spark):
    t = dt.datetime(2026, 6, 30, 20, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(1, t, "1h"), (2, t, "30h"), (3, t, "junk")], "id bigint, ts timestamp, ttl string")
    live, old = ops.expire(df, "ts", df["ttl"], NOW)
    assert sorted(r.id for r in live.collect()) == [2, 3] and [r.id for r in old.collect()] == [1]


PATTERNS = [(re.compile(r"(?i)(bearer )\S+"), r"\1[REDACTED]"), (re.compile(r"(?i)(password=)\S+"), r"\1[REDACTED]"),
            (re.compile(r"(?i)([a-z][a-z0-9+.\-]*://[^:/@\s]*:)[^@\s]+(@)"), r"\1[REDACTED]\2")]


def redact(m):
    if m is None:
        return None
    for p, r in PATTERNS:
        m = p.sub(r, m)
    return m


def test_redaction_golden(spark):
    # made-up secrets for the test
    msgs = ["db PASSWORD=hunter2 failed", "auth Bearer abc.def ok", "dsn postgres://app:s3cret@db:5432/x", "nothing here"]
    df = spark.createDataFrame([(m,) for m in msgs], "m string")
    got = [r.x for r in df.select(evops.redact(df.m).alias("x")).collect()]
    assert got == ["db PASSWORD=[REDACTED] failed", "auth Bearer [REDACTED] ok", "dsn postgres://app:[REDACTED]@db:5432/x", "nothing here"]


def test_no_part_of_a_secret_survives(spark):
    # made-up secrets for the test
    cases = {
        "postgres://u:p@ss@db/x": "postgres://u:[REDACTED]@db/x",
        "amqp://u:p/a#s@mq:5672": "amqp://u:[REDACTED]@mq:5672",
        "password=Bearer abc123": "password=[REDACTED] [REDACTED]",
        "GET http://shop:8080/x?mail=a@b.c": "GET http://shop:8080/x?mail=a@b.c",
    }
    df = spark.createDataFrame([(m,) for m in cases], "m string")
    assert {r.m: r.x for r in df.select("m", evops.redact(df.m).alias("x")).collect()} == cases


def test_evidence_assembly(spark, sf001, reports):
    want = {}
    for r in reports:
        for i, e in enumerate(json.loads(r["evidence"]) or []):
            msg = redact(e.get("message"))
            cid = hashlib.sha256("\n".join(x or "" for x in (e.get("type"), e.get("source"), e.get("resource"), msg)).encode()).hexdigest()
            ts = e.get("timestamp")
            key = (ts is None, ts or "", i)
            cur = want.get((r["report_id"], cid))
            if cur is None or key < cur[0]:
                want[(r["report_id"], cid)] = (key, (i, msg, bool(e.get("redacted")) or msg != e.get("message"), e.get("id")))
    got = {(x.report_id, x.id): (x.position, x.message, x.redacted, x.original_id) for x in jobs.evidence_assembly(spark, sf001).collect()}
    assert got == {k: v[1] for k, v in want.items()}
    assert not any("hunter" in (x[1] or "") for x in got.values())


def test_grounding_and_summary(spark, sf001, reports):
    want, summary = {}, defaultdict(lambda: [0, set(), 0, 0, 0])
    for r in reports:
        known = {e.get("id") for e in json.loads(r["evidence"]) or []} - {None}
        for i, d in enumerate(json.loads(r["diagnoses"]) or []):
            refs = d.get("evidence_refs") or []
            unknown = [x for x in refs if x not in known]
            want[(r["report_id"], i)] = (unknown, [x for x in refs if x in known], not unknown)
            s = summary[(d.get("category"), d.get("component"))]
            s[0] += 1
            s[1].add(r["report_id"])
            s[2] += d.get("severity") == "critical"
            s[3] += bool(unknown)
            s[4] += len(refs)
    got = {(x.report_id, x.diagnosis_position): (x.unknown_refs, x.evidence_refs, x.grounded) for x in jobs.check_grounding(spark, sf001).collect()}
    assert got == want
    got_s = {(x.category, x.component): (x.diagnoses, x.reports, x.critical, x.ungrounded, x.mean_refs)
             for x in jobs.diagnosis_summary(spark, sf001).collect()}
    assert got_s == {k: (v[0], len(v[1]), v[2], v[3], v[4] / v[0]) for k, v in summary.items()}


def test_filter_and_edges(spark, sf001, reports):
    want_f, edges = set(), set()
    for r in reports:
        ev = json.loads(r["evidence"]) or []
        for i, e in enumerate(ev):
            if e.get("type") in ("PodLog", "JobLog", "KubernetesEvent", "TestResult"):
                want_f.add((r["report_id"], i))
        rid = str(r["report_id"])
        edges |= {("pull_request", str(r["pr_number"]), "commit", r["commit_sha"]), ("commit", r["commit_sha"], "environment", r["environment"]),
                  ("environment", r["environment"], "namespace", r["namespace"]), ("namespace", r["namespace"], "report", rid)}
        known = {e.get("id") for e in ev} - {None}
        edges |= {("report", rid, "evidence", k) for k in known}
        for i, d in enumerate(json.loads(r["diagnoses"]) or []):
            edges |= {("evidence", x, "diagnosis", f"{rid}:{i}") for x in d.get("evidence_refs") or [] if x in known}
    assert {(x.report_id, x.position) for x in jobs.filter_evidence(spark, sf001).collect()} == want_f
    got = [tuple(x) for x in jobs.provenance_edges(spark, sf001).collect()]
    assert len(got) == len(set(got)) and set(got) == edges


def test_failure_clusters(spark, sf001, reports):
    parent = {r["report_id"]: r["report_id"] for r in reports}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in reports:
        keys = [("pr", r["pr_number"]), ("env", r["environment"])]
        keys += [("ev", e.get("type"), e.get("source"), e.get("resource"), e.get("message")) for e in json.loads(r["evidence"]) or []]
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(r["report_id"])
                parent[max(a, b)] = min(a, b)
            else:
                owner[k] = r["report_id"]
    comp = defaultdict(list)
    for rid in parent:
        comp[find(rid)].append(rid)
    want = {rid: (min(m), len(m)) for m in comp.values() for rid in m}
    got = {x.report_id: (x.cluster_id, x.cluster_size) for x in jobs.failure_clusters(spark, sf001).collect()}
    assert got == want


@pytest.mark.parametrize("name", ["event_timeline", "environments_touching", "suite_flakiness", "environment_expiry",
                                  "reconcile_cycles", "environment_activity"])
def test_matches_reference_sql(spark, sf001, name):
    from tests.oracle import assert_same

    assert_same(getattr(jobs, name)(spark, sf001), sf001, getattr(ops, name.upper() + "_SQL"))


def test_event_timeline_without_cut(spark, sf001, events):
    from vitrine.sources.tables import read_table

    want = {}
    for env, evs in by_env(events).items():
        for i, e in enumerate(sorted(evs, key=lambda e: (e["occurred_at"], e["event_id"])), start=1):
            want[e["event_id"]] = (env, i)
    got = {r.event_id: (r.environment, r.position) for r in ops.event_timeline(read_table(spark, sf001, "lifecycle_events"), last=None).collect()}
    assert got == want
