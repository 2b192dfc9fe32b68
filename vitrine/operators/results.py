"""Test-run analytics: per-test results, phases, pass rates, flakiness,
contract-test runs and console logs.

``test_runs.results`` holds each run's results as a JSON array in completion
order; ``explode_results`` turns it into one row per result with its 0-based
position. Per-run figures that need only one run's results are computed on
the run's row with array expressions; cross-run figures aggregate with
partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.sources.schemas import CONTRACT_RUN, TEST_RESULTS


def results_array(col: str = "results") -> Column:
    return F.coalesce(F.from_json(col, TEST_RESULTS), F.array().cast(TEST_RESULTS))


def explode_results(test_runs: DataFrame) -> DataFrame:
    """One row per result: run_id, pr_number, commit_sha, started_at, position, suite, name, status, duration_seconds."""
    r = test_runs.select(
        "run_id", "pr_number", "commit_sha", "started_at", F.posexplode(results_array()).alias("position", "r")
    )
    return r.select(
        "run_id", "pr_number", "commit_sha", "started_at", F.col("position").cast("int"),
        F.col("r")["suite"].alias("suite"), F.col("r")["name"].alias("name"),
        F.col("r")["status"].alias("status"), F.col("r")["duration_seconds"].alias("duration_seconds"),
    )


def _count(arr: Column, status: str) -> Column:
    return F.size(F.filter(arr, lambda r: r["status"] == F.lit(status))).cast("long")


def run_phases(test_runs: DataFrame) -> DataFrame:
    """The phase of each run from its result statuses (skipped results ignored)."""
    res = results_array()
    live = F.filter(res, lambda r: ~F.coalesce(r["status"] == F.lit("Skipped"), F.lit(False)))
    none_left = F.size(live) == 0
    all_pending = F.forall(live, lambda r: F.coalesce(r["status"] == F.lit("Pending"), F.lit(False)))
    unfinished = F.exists(live, lambda r: F.coalesce(r["status"].isin("Pending", "Running"), F.lit(False)))
    failed = F.exists(live, lambda r: F.coalesce(r["status"] == F.lit("Failed"), F.lit(False)))
    succeeded = F.exists(live, lambda r: F.coalesce(r["status"] == F.lit("Succeeded"), F.lit(False)))
    phase = (
        F.when(none_left | all_pending, "Pending")
        .when(unfinished, "Running")
        .when(~failed, "Succeeded")
        .when(~succeeded, "Failed")
        .otherwise("PartiallyFailed")
    )
    return test_runs.select(
        "run_id", phase.alias("phase"),
        _count(res, "Succeeded").alias("succeeded"), _count(res, "Failed").alias("failed"),
        _count(res, "Skipped").alias("skipped"),
    )


def failure_counts(test_runs: DataFrame) -> DataFrame:
    """Failures per (suite, name) over all runs, and the runs they occurred in."""
    r = explode_results(test_runs).filter(F.col("status") == "Failed")
    return r.groupBy("suite", "name").agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("run_id").alias("runs")
    )


def slowest_tests(test_runs: DataFrame) -> DataFrame:
    """The longest test of each run; a null duration ranks lowest, the later position wins a tie."""
    # structs compare field by field: has-duration, duration, position
    res = F.transform(results_array(), lambda r, i: F.struct(
        r["duration_seconds"].isNotNull().alias("has"),
        r["duration_seconds"].alias("d"), i.alias("pos"), r["suite"].alias("suite"), r["name"].alias("name"),
    ))
    best = F.array_max(res)
    kept = test_runs.select("run_id", best.alias("b")).filter(F.col("b").isNotNull())
    return kept.select(
        "run_id", F.col("b")["pos"].cast("int").alias("position"), F.col("b")["suite"].alias("suite"),
        F.col("b")["name"].alias("name"), F.col("b")["d"].alias("duration_seconds"),
    )


def pass_rates(test_runs: DataFrame, by: tuple[str, ...] = ("run_id", "suite")) -> DataFrame:
    """total, passed and pass rate (percent) per group; every status counts in the total."""
    r = explode_results(test_runs)
    agg = r.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("status") == "Succeeded").alias("passed")
    )
    return agg.withColumn("pass_rate", F.col("passed") / F.col("total") * 100.0)


def flaky_tests(test_runs: DataFrame) -> DataFrame:
    """Tests that both passed and failed on the same commit, and how often."""
    r = explode_results(test_runs).filter(F.col("status").isin("Succeeded", "Failed"))
    per_commit = r.groupBy("suite", "name", "pr_number", "commit_sha").agg(
        (F.bool_or(F.col("status") == "Succeeded") & F.bool_or(F.col("status") == "Failed")).alias("flaky")
    )
    per_test = per_commit.groupBy("suite", "name").agg(
        F.count(F.lit(1)).alias("commits"), F.count_if("flaky").alias("flaky_commits")
    )
    return per_test.filter(F.col("flaky_commits") > 0).withColumn(
        "flaky_rate", F.col("flaky_commits") / F.col("commits")
    )


def test_duration_quantiles(test_runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 test duration per suite, from merged quantile summaries."""
    r = explode_results(test_runs).filter(F.col("duration_seconds").isNotNull())
    agg = r.groupBy("suite").agg(
        F.count(F.lit(1)).alias("results"),
        F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "suite", "results", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def _finished_contracts(test_runs: DataFrame) -> DataFrame:
    c = test_runs.filter(F.col("contract").isNotNull()).select("run_id", F.from_json("contract", CONTRACT_RUN).alias("c"))
    return c.filter(F.col("c").isNotNull() & (F.coalesce(F.col("c")["inProgress"], F.lit(True)) == F.lit(False)))


def contract_results(test_runs: DataFrame) -> DataFrame:
    """One row per checked request of each finished contract-test run, with the service's defaults."""
    c = _finished_contracts(test_runs)
    cases = c.select(
        "run_id", F.col("c")["id"].alias("contract_id"),
        F.posexplode(F.coalesce(F.col("c")["testCaseResults"], F.array())).alias("case_position", "case"),
    )
    steps = cases.select(
        "run_id", "contract_id", F.col("case_position").cast("int"),
        F.coalesce(F.col("case")["operationName"], F.lit("?")).alias("operation"),
        F.posexplode(F.coalesce(F.col("case")["testStepResults"], F.array())).alias("step_position", "step"),
    )
    passed = F.coalesce(F.col("step")["success"], F.lit(False))
    return steps.select(
        "run_id", "contract_id", "case_position", F.col("step_position").cast("int"), "operation",
        passed.alias("passed"),
        F.when(~passed, F.coalesce(F.col("step")["message"], F.lit("schema violation"))).alias("message"),
    )


def contract_run_tally(test_runs: DataFrame) -> DataFrame:
    """Per finished contract run: passed and failed request checks and whether it passes."""
    c = _finished_contracts(test_runs)
    steps = F.flatten(F.transform(F.coalesce(F.col("c")["testCaseResults"], F.array()),
                                  lambda case: F.coalesce(case["testStepResults"], F.array())))
    total = F.size(steps).cast("long")
    passed = F.size(F.filter(steps, lambda s: F.coalesce(s["success"], F.lit(False)))).cast("long")
    return c.select(
        "run_id", F.col("c")["id"].alias("contract_id"), passed.alias("passed"),
        (total - passed).alias("failed"), (total == passed).alias("ok"),
    )


def _split_at(body: Column, sep: str) -> tuple[Column, Column]:
    """(text before the first ``sep``, text after it or null)."""
    idx = F.instr(body, sep)
    before = F.when(idx > 0, F.substring_index(body, sep, 1)).otherwise(body)
    after = F.when(idx > 0, F.substring(body, idx + F.lit(len(sep)), F.lit(1 << 30)))
    return before, after


def parse_test_logs(test_runs: DataFrame) -> DataFrame:
    """Console lines to (run_id, line_no, status, suite, test, detail); other lines are dropped.

    Three forms are read, anchored at the line start:
    ``PASS suite test[: detail]`` or ``FAIL suite: detail``; ``PASS: test[ — detail]``;
    and the two-space indented contract form ``  PASS  test[  — detail]``.
    """
    lines = test_runs.select("run_id", F.posexplode(F.split(F.coalesce("log", F.lit("")), "\n")).alias("i", "line"))
    line = F.col("line")
    form_a = line.rlike("^(PASS|FAIL) [^ :]")
    form_b = line.rlike("^(PASS|FAIL): ")
    form_c = line.rlike("^  (PASS|FAIL)  ")
    status_a = F.substring(line, 1, 4)
    rest0 = F.substring(line, 6, 1 << 30)
    suite_a = F.regexp_extract(rest0, "^([^ :]+)", 1)
    rest = F.substring(rest0, F.length(suite_a) + 1, F.lit(1 << 30))
    body_a = F.substring(rest, 2, 1 << 30)
    test_a, detail_a = _split_at(body_a, ": ")
    colon_detail = F.regexp_replace(rest, "^: ?", "")
    a_test = F.when(rest.startswith(" "), test_a)
    a_detail = F.when(rest.startswith(":"), colon_detail).when(rest.startswith(" "), detail_a)
    body_b = F.substring(line, 7, 1 << 30)
    test_b, detail_b = _split_at(body_b, " — ")
    status_c = F.substring(line, 3, 4)
    body_c = F.substring(line, 9, 1 << 30)
    test_c, detail_c = _split_at(body_c, "  — ")
    kept = lines.filter(form_a | form_b | form_c)
    status = F.when(form_c, status_c).otherwise(status_a)
    suite = F.when(form_a, suite_a).when(form_c, F.lit("contract"))
    test = F.when(form_a, a_test).when(form_b, test_b).otherwise(test_c)
    detail = F.when(form_a, a_detail).when(form_b, detail_b).otherwise(detail_c)
    return kept.select(
        "run_id", (F.col("i") + 1).cast("int").alias("line_no"), status.alias("status"), suite.alias("suite"),
        F.when(test != "", test).alias("test"), F.when(detail != "", detail).alias("detail"),
    )


def suite_results(parsed: DataFrame) -> DataFrame:
    """Passed and failed counts per run and suite; a suite passes when nothing failed."""
    agg = parsed.groupBy("run_id", "suite").agg(
        F.count_if(F.col("status") == "PASS").alias("passed"), F.count_if(F.col("status") == "FAIL").alias("failed")
    )
    return agg.withColumn("ok", F.col("failed") == 0)


# Checks of the smoke and regression suites: (name, expected status, body check).
# Body checks: "is_list", "has_key:<k>", "list_or_products", "contains:<text>".
SMOKE_CHECKS = [
    ("/healthz", 200, None),
    ("/api/products", 200, None),
]
REGRESSION_CHECKS = [
    ("homepage_html", 200, None),
    ("health", 200, None),
    ("products_list", 200, "is_list"),
    ("product_detail", 200, "has_key:id"),
    ("product_not_found", 404, None),
    ("discounted_products", 200, "list_or_products"),
    ("discounted_with_filter", 200, None),
    ("related_products", 200, "list_or_products"),
    ("related_invalid", 404, None),
]


def expectations(spark) -> DataFrame:
    rows = [("smoke", n, s, c) for n, s, c in SMOKE_CHECKS] + [("regression", n, s, c) for n, s, c in REGRESSION_CHECKS]
    return spark.createDataFrame(rows, "suite string, name string, expected_status int, body_check string")


def _body_ok(check: Column, body: Column) -> Column:
    v = F.try_parse_json(body)
    sch = F.schema_of_variant(v)
    key = F.regexp_extract(check, "^has_key:(.*)$", 1)
    text = F.regexp_extract(check, "^contains:(.*)$", 1)
    products = F.schema_of_variant(F.try_variant_get(v, "$.products", "variant"))
    return (
        F.when(check == "is_list", sch.startswith("ARRAY"))
        .when(check.startswith("has_key:"), sch.startswith("OBJECT") & F.array_contains(F.json_object_keys(F.to_json(v)), key))
        .when(check == "list_or_products", sch.startswith("ARRAY") | F.coalesce(products.startswith("ARRAY"), F.lit(False)))
        .when(check.startswith("contains:"), F.instr(F.lower(body), F.lower(text)) > 0)
    )


def check_responses(responses: DataFrame, expected: DataFrame, default_status: int = 200) -> DataFrame:
    """Judge recorded responses as the suites do.

    ``responses``: (run_id, suite, name, status, body, error); ``expected``:
    (suite, name, expected_status, body_check). A transport error fails with
    its text; then the status must equal the expected one (``expected X got Y``);
    then an optional body check must hold (``response check failed``). A check
    without an expectation expects ``default_status``. When neither a status
    nor an error was recorded the verdict is null (``status not recorded``). A
    missing body fails every body check.
    """
    j = responses.join(expected, ["suite", "name"], "left")
    exp = F.coalesce(F.col("expected_status"), F.lit(default_status))
    status_ok = F.col("status") == exp
    body_ok = F.when(F.col("body_check").isNull(), F.lit(True)).otherwise(
        F.coalesce(_body_ok(F.col("body_check"), F.col("body")), F.lit(False))
    )
    passed = (
        F.when(F.col("error").isNotNull(), F.lit(False)).when(F.col("status").isNull(), F.lit(None).cast("boolean"))
        .otherwise(status_ok & body_ok)
    )
    reason = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("status").isNull(), F.lit("status not recorded"))
        .when(~status_ok, F.concat(F.lit("expected "), exp.cast("string"), F.lit(" got "), F.col("status").cast("string")))
        .when(~body_ok, F.lit("response check failed"))
    )
    keep = [c for c in responses.columns if c not in ("body", "error")]
    return j.select(*keep, exp.cast("int").alias("expected_status"), passed.alias("passed"), reason.alias("reason"))


def pull_request_report(test_runs: DataFrame) -> DataFrame:
    """Per pull request the suites of its latest run (by start, then id) with status, passed and failed tests."""
    latest = test_runs.groupBy("pr_number").agg(F.max(F.struct("started_at", "run_id"))["run_id"].alias("run_id"))
    r = explode_results(test_runs.join(latest.select("run_id"), "run_id", "left_semi"))
    agg = r.groupBy("pr_number", "run_id", "suite").agg(
        F.count_if(F.col("status") == "Succeeded").alias("passed"), F.count_if(F.col("status") == "Failed").alias("failed"),
        F.count_if(F.col("status").isin("Pending", "Running")).alias("_open"),
    )
    status = (
        F.when(F.col("_open") > 0, "Running").when(F.col("failed") > 0, "Failed").when(F.col("passed") == 0, "Skipped").otherwise("Succeeded")
    )
    return agg.select("pr_number", "run_id", "suite", status.alias("status"), "passed", "failed")


def report_comments(report: DataFrame, marker: str) -> DataFrame:
    """``pr_number, body``: the rows of :func:`pull_request_report` as one Markdown table per pull request."""
    suite = F.replace(F.coalesce("suite", F.lit("(no suite)")), F.lit("|"), F.lit("\\|"))
    line = F.format_string("| %s | %s | %d | %d |", suite, "status", "passed", "failed")
    head = f"{marker}\n| Suite | Status | Passed | Failed |\n|---|---|---|---|\n"
    lines = F.array_sort(F.collect_list(line))
    return report.groupBy("pr_number").agg(F.concat(F.lit(head), F.array_join(lines, "\n")).alias("body"))


# Reference SQL (DuckDB dialect) over the raw test_runs table, used by the tests.
_RESULTS = """(
  SELECT run_id, pr_number, commit_sha, UNNEST(res) AS r, generate_subscripts(res, 1) - 1 AS position
  FROM (SELECT *, json_transform(results,
        '[{"suite":"VARCHAR","name":"VARCHAR","status":"VARCHAR","duration_seconds":"INTEGER"}]') AS res FROM test_runs)
)"""

FAILURE_COUNTS_SQL = f"""
SELECT r.suite AS suite, r.name AS name, COUNT(*) AS failures, COUNT(DISTINCT run_id) AS runs
FROM {_RESULTS} WHERE r.status = 'Failed' GROUP BY 1, 2
"""

PASS_RATES_SQL = f"""
SELECT run_id, r.suite AS suite, COUNT(*) AS total, COUNT(*) FILTER (WHERE r.status = 'Succeeded') AS passed,
       COUNT(*) FILTER (WHERE r.status = 'Succeeded') * 100.0 / COUNT(*) AS pass_rate
FROM {_RESULTS} GROUP BY 1, 2
"""

FLAKY_TESTS_SQL = f"""
SELECT suite, name, COUNT(*) AS commits, COUNT(*) FILTER (WHERE flaky) AS flaky_commits,
       COUNT(*) FILTER (WHERE flaky) / COUNT(*) AS flaky_rate
FROM (
  SELECT r.suite AS suite, r.name AS name, pr_number, commit_sha,
         bool_or(r.status = 'Succeeded') AND bool_or(r.status = 'Failed') AS flaky
  FROM {_RESULTS} WHERE r.status IN ('Succeeded', 'Failed') GROUP BY 1, 2, 3, 4
) GROUP BY 1, 2 HAVING COUNT(*) FILTER (WHERE flaky) > 0
"""

SLOWEST_TESTS_SQL = f"""
SELECT run_id, CAST(position AS INTEGER) AS position, r.suite AS suite, r.name AS name, r.duration_seconds AS duration_seconds
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY r.duration_seconds DESC NULLS LAST, position DESC) AS k
  FROM {_RESULTS}
) WHERE k = 1
"""

RUN_PHASES_SQL = f"""
SELECT t.run_id,
       CASE WHEN COALESCE(live, 0) = 0 OR live = pending THEN 'Pending'
            WHEN pending + running > 0 THEN 'Running'
            WHEN failed = 0 THEN 'Succeeded'
            WHEN succeeded = 0 THEN 'Failed'
            ELSE 'PartiallyFailed' END AS phase,
       COALESCE(succeeded, 0) AS succeeded, COALESCE(failed, 0) AS failed, COALESCE(skipped, 0) AS skipped
FROM test_runs t LEFT JOIN (
  SELECT run_id, COUNT(*) FILTER (WHERE r.status IS DISTINCT FROM 'Skipped') AS live,
         COUNT(*) FILTER (WHERE r.status = 'Pending') AS pending, COUNT(*) FILTER (WHERE r.status = 'Running') AS running,
         COUNT(*) FILTER (WHERE r.status = 'Succeeded') AS succeeded, COUNT(*) FILTER (WHERE r.status = 'Failed') AS failed,
         COUNT(*) FILTER (WHERE r.status = 'Skipped') AS skipped
  FROM {_RESULTS} GROUP BY run_id
) s ON s.run_id = t.run_id
"""


def suite_duration_trend(test_runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per suite and UTC day of the run's start: results with a duration, approximate p50 and p90.

    Quantile summaries are merged from per-task partials, so a busy day of
    a busy suite costs no more than a quiet one.
    """
    from vitrine.functions.timeutil import utc_day

    r = explode_results(test_runs).filter(F.col("duration_seconds").isNotNull())
    agg = r.groupBy("suite", utc_day(F.col("started_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("results"),
        F.percentile_approx("duration_seconds", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select("suite", "day", "results", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))


PULL_REQUEST_REPORT_SQL = f"""
SELECT pr_number, run_id, r.suite AS suite,
       CASE WHEN COUNT(*) FILTER (WHERE r.status IN ('Pending', 'Running')) > 0 THEN 'Running'
            WHEN COUNT(*) FILTER (WHERE r.status = 'Failed') > 0 THEN 'Failed'
            WHEN COUNT(*) FILTER (WHERE r.status = 'Succeeded') = 0 THEN 'Skipped' ELSE 'Succeeded' END AS status,
       COUNT(*) FILTER (WHERE r.status = 'Succeeded') AS passed, COUNT(*) FILTER (WHERE r.status = 'Failed') AS failed
FROM {_RESULTS}
WHERE run_id IN (SELECT FIRST(run_id ORDER BY started_at DESC, run_id DESC) FROM test_runs GROUP BY pr_number)
GROUP BY 1, 2, 3
"""
