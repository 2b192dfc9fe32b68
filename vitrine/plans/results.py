"""Test-run jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import outcomes, responses, run_history
from vitrine.operators import results as ops
from vitrine.operators.changes import REPORT_MARKER
from vitrine.session import materialize, work_dir
from vitrine.sources.tables import read_table


def _runs(spark, root):
    return read_table(spark, root, "test_runs")


def run_phases(spark: SparkSession, root: str) -> DataFrame:
    return ops.run_phases(_runs(spark, root))


def failure_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.failure_counts(_runs(spark, root))


def slowest_tests(spark: SparkSession, root: str) -> DataFrame:
    return ops.slowest_tests(_runs(spark, root))


def pass_rates(spark: SparkSession, root: str) -> DataFrame:
    return ops.pass_rates(_runs(spark, root))


def flaky_tests(spark: SparkSession, root: str) -> DataFrame:
    return ops.flaky_tests(_runs(spark, root))


def test_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ops.test_duration_quantiles(_runs(spark, root))


def contract_results(spark: SparkSession, root: str) -> DataFrame:
    return ops.contract_results(_runs(spark, root))


def contract_run_tally(spark: SparkSession, root: str) -> DataFrame:
    return ops.contract_run_tally(_runs(spark, root))


def test_log_tally(spark: SparkSession, root: str) -> DataFrame:
    """Parse the console logs, write the parsed lines, and tally per run and suite."""
    out = f"{work_dir(spark, 'test-log')}/parsed_lines"
    ops.parse_test_logs(_runs(spark, root)).write.parquet(out)
    return ops.suite_results(spark.read.parquet(out))


def check_responses(spark: SparkSession, root: str) -> DataFrame:
    """Judge what the smoke and regression checks got back from the API; calls that are no checks are left out."""
    expected = ops.expectations(spark)
    answers = read_table(spark, root, "api_responses").select("response_id", "run_id", "suite", "name", "url", "status", "body", "error")
    return ops.check_responses(answers.join(expected, ["suite", "name"], "left_semi"), expected)


def suite_duration_trend(spark: SparkSession, root: str) -> DataFrame:
    return ops.suite_duration_trend(_runs(spark, root))


def pull_request_report(spark: SparkSession, root: str) -> DataFrame:
    """The suites of each pull request's latest run; also writes them as one comment body per pull request."""
    report = materialize(ops.pull_request_report(_runs(spark, root)), "pull-request-report")
    ops.report_comments(report, REPORT_MARKER).write.parquet(f"{work_dir(spark, 'report-comments')}/comments")
    return report


def pull_request_scorecard(spark: SparkSession, root: str) -> DataFrame:
    tables = [read_table(spark, root, t) for t in ("pull_requests", "pr_comments", "test_runs", "failure_reports", "previews")]
    return outcomes.pull_request_scorecard(*tables)


def plan_backtest(spark: SparkSession, root: str) -> DataFrame:
    return outcomes.plan_backtest(read_table(spark, root, "test_plans"), _runs(spark, root))


def plan_duration_estimate(spark: SparkSession, root: str) -> DataFrame:
    return run_history.plan_duration_estimate(read_table(spark, root, "test_plans"), _runs(spark, root))


def test_breakages(spark: SparkSession, root: str) -> DataFrame:
    return run_history.test_breakages(_runs(spark, root))


def validate_responses(spark: SparkSession, root: str) -> DataFrame:
    return responses.validate_responses(read_table(spark, root, "api_responses"))
