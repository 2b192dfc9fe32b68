"""Estimates, breakages, teardown, self time and evidence lineage, against reference SQL or a plain reading of the same rows."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

from tests.oracle import assert_same
from vitrine.operators import environments, evidence, run_history, traces
from vitrine.plans import history as history_jobs
from vitrine.plans import results as result_jobs
from vitrine.sources.tables import read_table


def test_plan_durations(spark, sf001):
    assert_same(result_jobs.plan_duration_estimate(spark, sf001), sf001, run_history.PLAN_DURATION_ESTIMATE_SQL)


def test_later_runs_change_no_estimate(spark, sf001):
    plans, runs = read_table(spark, sf001, "test_plans").limit(40), read_table(spark, sf001, "test_runs")
    last = plans.agg({"requested_at": "max"}).first()[0]
    rows = [sorted(map(tuple, run_history.plan_duration_estimate(plans, r).collect())) for r in (runs, runs.filter(runs.finished_at < last))]
    assert [(i, n, round(s, 6)) for i, n, s in rows[0]] == [(i, n, round(s, 6)) for i, n, s in rows[1]]


def test_breakages(spark, sf001):
    assert_same(result_jobs.test_breakages(spark, sf001), sf001, run_history.TEST_BREAKAGES_SQL)


def test_teardown(spark, sf001):
    assert_same(history_jobs.preview_teardown(spark, sf001), sf001, environments.PREVIEW_TEARDOWN_SQL)
    tables = [read_table(spark, sf001, t) for t in ("previews", "test_plans", "test_runs", "lifecycle_events")]
    kept, verdicts = environments.preview_teardown(*tables)
    gone = {(r.table_name, r.id) for r in verdicts.filter("removed").collect()}
    assert gone
    for table, (name, id_) in zip(tables[1:], {"test_plans": "plan_id", "test_runs": "run_id", "lifecycle_events": "event_id"}.items(), strict=True):
        want = Counter(r[0] for r in table.select(id_).collect() if (name, r[0]) not in gone)
        assert Counter(r[0] for r in kept[name].select(id_).collect()) == want and kept[name].columns == table.columns


def _self_times(rows):
    """Every microsecond counted one by one would take too long: cut each span at the ends of its children instead."""
    out = defaultdict(lambda: [0, 0, 0])
    for spans, processes in rows:
        listed = []
        for s in json.loads(spans):
            start = s.get("startTime") or 0
            parent = next((r.get("spanID") for r in s.get("references") or [] if r.get("refType") == "CHILD_OF"), None)
            name = (processes.get(s.get("processID")) or {}).get("serviceName") or "?"
            listed.append((s.get("spanID"), parent, start, start + max(s.get("duration") or 0, 0), (name, s.get("operationName") or "?")))
        place = {}
        for i, s in enumerate(listed):
            if s[0] is not None:
                place.setdefault(s[0], i)
        for i, (_, _, low, high, key) in enumerate(listed):
            children = [(s[2], s[3]) for j, s in enumerate(listed) if j != i and place.get(s[1], -1) == i]
            cuts = sorted({low, high, *(min(max(t, low), high) for c in children for t in c)})
            free = sum(b - a for a, b in zip(cuts, cuts[1:], strict=False) if not any(s <= a and b <= e for s, e in children))
            out[key] = [x + y for x, y in zip(out[key], (1, high - low, free), strict=True)]
    return {(*k, *v) for k, v in out.items()}


def test_self_time(spark, sf001):
    table = read_table(spark, sf001, "traces")
    rows = {r.traceID: (r.spans, json.loads(r.processes)) for r in table.collect()}
    assert {tuple(r) for r in traces.operation_self_time(table).collect()} == _self_times(rows.values())


def test_self_time_of_overlapping_and_outlying_children(spark):
    # made-up spans: two children overlap, one runs past its parent, one names itself, one has no id and a negative duration
    def span(id_, parent, start, duration):
        return {"spanID": id_, "operationName": id_, "startTime": start, "duration": duration, "references": [{"refType": "CHILD_OF", "spanID": parent}] if parent else []}

    spans = [span("b", "a", 10, 30), span("a", None, 0, 100), span("c", "a", 20, 40), span("d", "a", 90, 50), span("e", "e", 5, 5), span(None, "a", 1, -5), span("a", "b", 0, 12)]
    table = spark.createDataFrame([("t", json.dumps(spans), "{}", None)] * 2, "traceID string, spans string, processes string, warnings array<string>")
    got = {tuple(r) for r in traces.operation_self_time(table).collect()}
    assert got == _self_times([(json.dumps(spans), {})]) and ("?", "e", 1, 5, 5) in got


def test_lineage_of_cited_evidence(spark, sf001):
    table = read_table(spark, sf001, "failure_reports")
    reports = sorted(table.collect(), key=lambda r: (r.created_at, r.report_id))
    seen, want = defaultdict(dict), []
    for r in reports:
        for e in json.loads(r.evidence):
            seen[tuple(e.get(k) for k in ("type", "source", "resource", "message"))].setdefault(r.report_id, r)
    for r in reports:
        items = json.loads(r.evidence)
        for position, diagnosis in enumerate(json.loads(r.diagnoses)):
            for ref in set(diagnosis.get("evidence_refs") or []) - {None}:
                item = next((e for e in items if e.get("id") == ref), None)
                if item:
                    same = seen[tuple(item.get(k) for k in ("type", "source", "resource", "message"))]
                    first = next(iter(same.values()))
                    want.append((r.report_id, position, ref, r.pr_number, r.commit_sha, len(same), first.report_id, first.pr_number, first.commit_sha))
    assert sorted(map(tuple, evidence.diagnosis_lineage(table).collect())) == sorted(want) and want
