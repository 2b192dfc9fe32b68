"""Test-run operators against brute-force Python and the golden cases."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from vitrine.operators import results as ops
from vitrine.plans import results as jobs


@pytest.fixture(scope="module")
def runs(sf001):
    rows = pq.read_table(os.path.join(sf001, "test_runs.parquet")).to_pylist()
    for r in rows:
        r["res"] = json.loads(r["results"]) or []
    return rows


def phase(res):
    live = [r["status"] for r in res if r["status"] != "Skipped"]
    if not live or all(s == "Pending" for s in live):
        return "Pending"
    if any(s in ("Pending", "Running") for s in live):
        return "Running"
    if "Failed" not in live:
        return "Succeeded"
    if "Succeeded" not in live:
        return "Failed"
    return "PartiallyFailed"


def test_run_phases(spark, sf001, runs):
    want = {r["run_id"]: (phase(r["res"]), sum(x["status"] == "Succeeded" for x in r["res"]),
                          sum(x["status"] == "Failed" for x in r["res"]), sum(x["status"] == "Skipped" for x in r["res"])) for r in runs}
    got = {r.run_id: (r.phase, r.succeeded, r.failed, r.skipped) for r in jobs.run_phases(spark, sf001).collect()}
    assert got == want


def test_counts_slowest_rates(spark, sf001, runs):
    fails, fail_runs = Counter(), defaultdict(set)
    slow, rates = {}, defaultdict(lambda: [0, 0])
    for r in runs:
        best = None
        for i, x in enumerate(r["res"]):
            if x["status"] == "Failed":
                fails[(x["suite"], x["name"])] += 1
                fail_runs[(x["suite"], x["name"])].add(r["run_id"])
            key = (x["duration_seconds"] is not None, x["duration_seconds"] or 0, i)
            if best is None or key > best[0]:
                best = (key, (i, x["suite"], x["name"], x["duration_seconds"]))
            rates[(r["run_id"], x["suite"])][0] += 1
            rates[(r["run_id"], x["suite"])][1] += x["status"] == "Succeeded"
        if best:
            slow[r["run_id"]] = best[1]
    assert {(r.suite, r.name): (r.failures, r.runs) for r in jobs.failure_counts(spark, sf001).collect()} == {
        k: (v, len(fail_runs[k])) for k, v in fails.items()}
    assert {r.run_id: (r.position, r.suite, r.name, r.duration_seconds) for r in jobs.slowest_tests(spark, sf001).collect()} == slow
    got = {(r.run_id, r.suite): (r.total, r.passed, r.pass_rate) for r in jobs.pass_rates(spark, sf001).collect()}
    assert got == {k: (t, p, p / t * 100.0) for k, (t, p) in rates.items()}


def test_flaky_tests(spark, sf001, runs):
    seen = defaultdict(lambda: defaultdict(set))
    for r in runs:
        for x in r["res"]:
            if x["status"] in ("Succeeded", "Failed"):
                seen[(x["suite"], x["name"])][(r["pr_number"], r["commit_sha"])].add(x["status"])
    want = {}
    for k, commits in seen.items():
        flaky = sum(len(s) == 2 for s in commits.values())
        if flaky:
            want[k] = (len(commits), flaky)
    got = {(r.suite, r.name): (r.commits, r.flaky_commits) for r in jobs.flaky_tests(spark, sf001).collect()}
    assert got == want


def test_duration_quantiles_within_rank_error(spark, sf001, runs):
    durs = defaultdict(list)
    for r in runs:
        for x in r["res"]:
            if x["duration_seconds"] is not None:
                durs[x["suite"]].append(x["duration_seconds"])
    for row in jobs.test_duration_quantiles(spark, sf001).collect():
        values = sorted(durs[row.suite])
        n = len(values)
        assert row.results == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = q * n
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_contracts(spark, sf001, runs):
    steps, tally = Counter(), {}
    for r in runs:
        if r["contract"] is None:
            continue
        c = json.loads(r["contract"])
        if c.get("inProgress") is not False:
            continue
        p = f = 0
        for ci, case in enumerate(c.get("testCaseResults") or []):
            for si, st in enumerate(case.get("testStepResults") or []):
                ok = bool(st.get("success"))
                p, f = p + ok, f + (not ok)
                op = case.get("operationName")
                steps[(r["run_id"], c.get("id"), ci, si, op if op is not None else "?", ok,
                       None if ok else (st.get("message") if st.get("message") is not None else "schema violation"))] += 1
        tally[r["run_id"]] = (c.get("id"), p, f, f == 0)
    cols = ["run_id", "contract_id", "case_position", "step_position", "operation", "passed", "message"]
    assert Counter(tuple(x[c] for c in cols) for x in jobs.contract_results(spark, sf001).collect()) == steps
    assert {x.run_id: (x.contract_id, x.passed, x.failed, x.ok) for x in jobs.contract_run_tally(spark, sf001).collect()} == tally


def parse_line(line):
    if line[:5] in ("PASS ", "FAIL ") and len(line) > 5 and line[5] not in " :":
        rest0 = line[5:]
        i = 0
        while i < len(rest0) and rest0[i] not in " :":
            i += 1
        suite, rest = rest0[:i], rest0[i:]
        if rest.startswith(":"):
            d = rest[1:]
            d = d[1:] if d.startswith(" ") else d
            return line[:4], suite, None, d or None
        if rest.startswith(" "):
            body = rest[1:]
            t, sep, d = body.partition(": ")
            return line[:4], suite, t or None, (d or None) if sep else None
        return line[:4], suite, None, None
    if line[:6] in ("PASS: ", "FAIL: "):
        t, sep, d = line[6:].partition(" — ")
        return line[:4], None, t or None, (d or None) if sep else None
    if line[:8] in ("  PASS  ", "  FAIL  "):
        t, sep, d = line[8:].partition("  — ")
        return line[2:6], "contract", t or None, (d or None) if sep else None
    return None


def test_log_forms(spark):
    # made-up console lines in the three result forms and two noise forms
    lines = [
        "PASS smoke /healthz: 200", "FAIL regression health: expected 200 got 500", "PASS e2e close_detail",
        "PASS contract GET /api/stats", "FAIL contract: timeout", "PASS: test_health",
        "FAIL: test_stats — missing key: low_stock", "  PASS  GET /api/products", "  FAIL  POST /api/orders  — message",
        "Results: 2 passed, 0 failed", "WARN poll: slow", "FAILED x", "pass smoke x",
    ]
    df = spark.createDataFrame([(1, "\n".join(lines))], "run_id bigint, log string")
    got = [(r.status, r.suite, r.test, r.detail) for r in ops.parse_test_logs(df).orderBy("line_no").collect()]
    assert got == [parse_line(x) for x in lines if parse_line(x)]
    assert got[4] == ("FAIL", "contract", None, "timeout") and got[6] == ("FAIL", None, "test_stats", "missing key: low_stock")


def test_log_tally_matches_python(spark, sf001, runs):
    want = defaultdict(lambda: [0, 0])
    for r in runs:
        for line in r["log"].split("\n"):
            p = parse_line(line)
            if p:
                want[(r["run_id"], p[1])][0 if p[0] == "PASS" else 1] += 1
    got = {(x.run_id, x.suite): [x.passed, x.failed] for x in jobs.test_log_tally(spark, sf001).collect()}
    assert got == dict(want)


def test_check_responses_rules(spark):
    # made-up recorded responses
    resp = spark.createDataFrame([
        (1, "regression", "product_not_found", 404, None, None),
        (1, "regression", "product_detail", 200, '{"name": "x"}', None),
        (1, "regression", "products_list", 200, "[1]", None),
        (1, "regression", "health", 500, None, None),
        (1, "smoke", "/healthz", None, None, "timeout"),
        (1, "regression", "unknown_check", 200, None, None),
        (1, "regression", "related_products", 200, '{"products": []}', None),
    ], "run_id bigint, suite string, name string, status int, body string, error string")
    got = {r.name: (r.passed, r.reason) for r in ops.check_responses(resp, ops.expectations(spark)).collect()}
    assert got == {
        "product_not_found": (True, None), "product_detail": (False, "response check failed"),
        "products_list": (True, None), "health": (False, "expected 200 got 500"), "/healthz": (False, "timeout"),
        "unknown_check": (True, None), "related_products": (True, None),
    }
    no_body = resp.filter("name = 'products_list'").withColumn("body", F.lit(None).cast("string"))
    assert ops.check_responses(no_body, ops.expectations(spark)).first().reason == "response check failed"


def test_check_responses_judges_recorded_checks(spark, sf001):
    rows = jobs.check_responses(spark, sf001).collect()
    assert rows and all(r.passed is not None and r.name != "warm_up" for r in rows)
    assert {r.passed for r in rows} == {True, False}
    assert all(r.status == 404 for r in rows if r.passed and r.name in ("product_not_found", "related_invalid"))


@pytest.mark.parametrize("name", ["failure_counts", "pass_rates", "flaky_tests", "slowest_tests", "run_phases"])
def test_matches_reference_sql(spark, sf001, name):
    from tests.oracle import assert_same

    assert_same(getattr(jobs, name)(spark, sf001), sf001, getattr(ops, name.upper() + "_SQL"))


def test_suite_duration_trend(spark, sf001, runs):
    import datetime as dt

    durs = defaultdict(list)
    for r in runs:
        day = r["started_at"].astimezone(dt.timezone.utc).date()
        for x in r["res"]:
            if x["duration_seconds"] is not None:
                durs[(x["suite"], day)].append(x["duration_seconds"])
    rows = jobs.suite_duration_trend(spark, sf001).collect()
    assert {(r.suite, r.day): r.results for r in rows} == {k: len(v) for k, v in durs.items()}
    for row in rows:
        values = sorted(durs[(row.suite, row.day)])
        n = len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            assert sum(x < v for x in values) - 0.01 * n - 1 <= q * n <= sum(x <= v for x in values) + 0.01 * n + 1
