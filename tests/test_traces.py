"""Trace reports against a brute-force Python reading of the same JSON."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from vitrine.operators import traces as ops
from vitrine.plans import traces as jobs


def _load(root):
    rows = pq.read_table(os.path.join(root, "traces.parquet")).to_pylist()
    seen, out = set(), []
    for r in rows:
        if r["traceID"] in seen:
            continue
        seen.add(r["traceID"])
        out.append((r["traceID"], json.loads(r["spans"]) or [], json.loads(r["processes"]) or {}))
    return out


def _service(span, procs):
    proc = procs.get(span.get("processID")) if span.get("processID") is not None else None
    name = (proc or {}).get("serviceName")
    return name if name is not None else "?"


def _truthy(raw):
    return raw is not None and bool(json.loads(raw))


def _text(raw):
    v = json.loads(raw)
    return v if isinstance(v, str) else raw.strip()


def _last(tags, key):
    vals = [t.get("value") for t in tags or [] if t.get("key") == key]
    return vals[-1] if vals else None


@pytest.fixture(scope="module")
def brute(sf001):
    return _load(sf001)


def _rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_read_spans(spark, sf001, brute):
    want = Counter()
    for tid, spans, procs in brute:
        for i, s in enumerate(spans):
            want[(tid, i, s.get("spanID"), _service(s, procs), s.get("operationName") or "?" if s.get("operationName") is not None else "?",
                  s.get("startTime"), s.get("duration") if s.get("duration") is not None else 0,
                  len(s.get("tags") or []), len(s.get("logs") or []))] += 1
    cols = ["trace_id", "position", "span_id", "service", "operation", "start_us", "duration_us", "tag_count", "log_count"]
    assert _rows(jobs.read_spans(spark, sf001), cols) == want


def test_trace_summaries(spark, sf001, brute):
    want = Counter()
    for tid, spans, _ in brute:
        first = spans[0] if spans else {}
        err = any(t.get("key") == "error" and _truthy(t.get("value")) for s in spans for t in s.get("tags") or [])
        want[(tid, len(spans), first.get("startTime") or 0, first.get("duration") or 0, err)] += 1
    cols = ["trace_id", "span_count", "start_us", "duration_us", "has_error"]
    assert _rows(jobs.trace_summaries(spark, sf001), cols) == want


def test_span_details(spark, sf001, brute):
    want = Counter()
    for tid, spans, procs in brute:
        for i, s in enumerate(spans):
            err = _last(s.get("tags"), "error")
            st = _last(s.get("tags"), "http.status_code")
            op = s.get("operationName")
            want[(tid, i, _service(s, procs), op if op is not None else "?", (s.get("duration") or 0) / 1000.0,
                  _truthy(err), _text(st) if _truthy(st) else None)] += 1
    cols = ["trace_id", "position", "service", "operation", "duration_ms", "error", "http_status"]
    assert _rows(jobs.span_details(spark, sf001), cols) == want


def test_service_error_rates_and_services(spark, sf001, brute):
    traces_by, errs_by, spans_by = defaultdict(set), defaultdict(set), Counter()
    for tid, spans, procs in brute:
        for s in spans:
            svc = _service(s, procs)
            traces_by[svc].add(tid)
            if any(t.get("key") == "error" and _truthy(t.get("value")) for t in s.get("tags") or []):
                errs_by[svc].add(tid)
            proc = procs.get(s.get("processID")) if s.get("processID") is not None else None
            if proc and proc.get("serviceName") is not None:
                spans_by[proc["serviceName"]] += 1
    got = {r.service: (r.traces, r.error_traces) for r in jobs.service_error_rates(spark, sf001).collect()}
    assert got == {k: (len(v), len(errs_by[k])) for k, v in traces_by.items()}
    got_services = {r.service: r.span_count for r in jobs.list_services(spark, sf001).collect()}
    assert got_services == dict(spans_by)


def test_span_log_messages(spark, sf001, brute):
    want = Counter()
    for tid, spans, _ in brute:
        for i, s in enumerate(spans):
            for j, log in enumerate(s.get("logs") or []):
                for k, f in enumerate(log.get("fields") or []):
                    if f.get("key") in ("message", "error", "event"):
                        want[(tid, i, j, k, f["key"], _text(f["value"]) if f.get("value") is not None else None)] += 1
    cols = ["trace_id", "span_position", "log_position", "field_position", "key", "value"]
    assert _rows(jobs.span_log_messages(spark, sf001), cols) == want


def _depths(spans):
    first = {}
    for i, s in enumerate(spans):
        first.setdefault(s.get("spanID"), i)
    parent = []
    for s in spans:
        refs = [r for r in s.get("references") or [] if r.get("refType") == "CHILD_OF"]
        parent.append(first.get(refs[0].get("spanID")) if refs else None)
    out = []
    for i in range(len(spans)):
        seen, cur, d = set(), i, 0
        while parent[cur] is not None and cur not in seen:
            seen.add(cur)
            cur, d = parent[cur], d + 1
        out.append((None, None) if parent[cur] is not None else (d, spans[cur].get("spanID")))
    return out


def test_span_depths(spark, sf001, brute):
    want = Counter()
    for tid, spans, _ in brute:
        for i, (d, root) in enumerate(_depths(spans)):
            want[(tid, i, spans[i].get("spanID"), d, root)] += 1
    cols = ["trace_id", "position", "span_id", "depth", "root_span_id"]
    assert _rows(jobs.span_depths(spark, sf001), cols) == want


def test_http_status_breakdown(spark, sf001, brute):
    want = Counter()
    for _, spans, procs in brute:
        for s in spans:
            st = _last(s.get("tags"), "http.status_code")
            want[(_service(s, procs), _text(st) if _truthy(st) else None)] += 1
    got = {(r.service, r.status): r.spans for r in jobs.http_status_breakdown(spark, sf001).collect()}
    assert got == dict(want)


def _traces_df(spark, spans_list, procs=None):
    # made-up traces for the golden cases
    rows = [(f"t{i}", json.dumps(sp), json.dumps(procs or {"p1": {"serviceName": "api"}}), None) for i, sp in enumerate(spans_list)]
    return spark.createDataFrame(rows, "traceID string, spans string, processes string, warnings array<string>")


def _span(sid, start, dur, tags=(), parent=None):
    refs = [{"refType": "CHILD_OF", "traceID": "t", "spanID": parent}] if parent else []
    return {"spanID": sid, "operationName": "op", "references": refs, "startTime": start, "duration": dur,
            "processID": "p1", "tags": [{"key": k, "type": "x", "value": v} for k, v in tags], "logs": []}


def test_summary_golden_cases(spark):
    df = _traces_df(spark, [
        [_span("a", 10, 1500), _span("b", 20, 9000)],
        [],
        [_span("a", 1, 1, tags=[("error", "false")])],
        [_span("a", 1, 1, tags=[("error", '"false"')])],
        [_span("a", 1, 1, tags=[("error", "true"), ("error", "false")])],
    ])
    got = {r.trace_id: (r.span_count, r.duration_ms, r.has_error) for r in ops.trace_summaries(df).collect()}
    assert got == {"t0": (2, 1.5, False), "t1": (0, 0.0, False), "t2": (1, 0.001, False), "t3": (1, 0.001, True), "t4": (1, 0.001, True)}
    details = {r.trace_id: r.error for r in ops.span_details(df).collect()}
    assert details["t4"] is False


def test_critical_path_follows_latest_child(spark):
    spans = [_span("r", 0, 100), _span("x", 10, 20, parent="r"), _span("y", 15, 80, parent="r"), _span("z", 20, 30, parent="y")]
    got = [r.span_id for r in ops.trace_critical_path(_traces_df(spark, [spans])).orderBy("step").collect()]
    assert got == ["r", "y", "z"]


def test_depth_cycle_is_null(spark):
    spans = [_span("a", 0, 1, parent="b"), _span("b", 0, 1, parent="a"), _span("c", 0, 1), _span("d", 0, 1, parent="c")]
    got = {r.span_id: (r.depth, r.root_span_id) for r in ops.span_depths(_traces_df(spark, [spans])).collect()}
    assert got == {"a": (None, None), "b": (None, None), "c": (0, "c"), "d": (1, "c")}


def test_one_very_large_trace(spark):
    n = 50_000
    spans = [_span("s0", 0, n)] + [_span(f"s{i}", i, n - i, parent=f"s{i - 1 if i % 2 else i // 2}") for i in range(1, n)]
    want = [0]
    for i in range(1, n):
        want.append(want[i - 1 if i % 2 else i // 2] + 1)
    df = _traces_df(spark, [spans])
    assert {r.position: r.depth for r in ops.span_depths(df).collect()} == dict(enumerate(want))
    path = ops.trace_critical_path(df).orderBy("step").collect()
    assert path[0].span_id == "s0" and [r.step for r in path] == list(range(len(path)))


def test_critical_path_ties_and_cycles(spark):
    tie = [_span("r", 0, 10), _span("q", 0, 10), _span("x", 0, 5, parent="r"), _span("y", 1, 4, parent="r"), _span("r", 3, 1, parent="x")]
    cycle = [_span("a", 0, 1, parent="b"), _span("b", 0, 1, parent="a")]
    got = ops.trace_critical_path(_traces_df(spark, [tie, cycle])).orderBy("trace_id", "step").collect()
    assert [(r.trace_id, r.position, r.self_us) for r in got] == [("t0", 0, 5), ("t0", 2, 4), ("t0", 4, 1)]
