"""Tests followed over many runs: how long they are expected to take, and when they broke and were fixed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.timeutil import utc_day
from vitrine.operators.results import results_array
from vitrine.sources.schemas import SELECTORS


def _same(left: str, right: str):
    return F.col(left).eqNullSafe(F.col(right))


def plan_duration_estimate(plans: DataFrame, test_runs: DataFrame) -> DataFrame:
    """``plan_id, tests, estimated_seconds`` for every plan of tests to run.

    A test's estimate is its mean duration over all passed and failed results
    of runs that finished before the plan was requested; later runs never
    change it. A ``*`` selector covers its whole suite. Plans are not joined
    with runs: a test has running totals over days, and only the results of the
    day of a request are put in order with it, so that a test that ran in every
    run is spread over its days.
    """
    finished = F.filter(results_array(), lambda r: r["status"].isin("Succeeded", "Failed") & r["duration_seconds"].isNotNull())
    timed = test_runs.filter("finished_at is not null").select("finished_at", F.explode(finished).alias("r"))
    timed = timed.select(F.col("r.suite").alias("suite"), F.col("r.name").alias("name"), F.col("finished_at").alias("at"), F.col("r.duration_seconds").cast("double").alias("seconds"))
    timed = timed.filter("suite is not null").withColumn("day", utc_day(F.col("at")))
    daily = timed.groupBy("suite", "name", "day").agg(F.sum("seconds").alias("seconds"), F.count(F.lit(1)).alias("times"))

    chosen = F.concat(*(F.coalesce(F.from_json(c, SELECTORS), F.array().cast(SELECTORS)) for c in ("must_run", "should_run")))
    selectors = plans.select("plan_id", F.col("requested_at").alias("at"), F.explode(chosen).alias("s")).select("plan_id", "at", F.col("s.suite").alias("suite"), F.col("s.name").alias("wanted"))
    tests = daily.select("suite", "name").distinct()
    asked = selectors.join(tests, "suite").filter("wanted = '*' or wanted = name").select("plan_id", "at", "suite", "name").distinct().withColumn("day", utc_day(F.col("at")))

    # what each test took before the days that are asked for
    nothing = asked.select("suite", "name", "day", F.lit(0.0).alias("seconds"), F.lit(0).cast("long").alias("times")).distinct()
    days = daily.union(nothing).groupBy("suite", "name", "day").agg(F.sum("seconds").alias("seconds"), F.sum("times").alias("times"))
    before = Window.partitionBy("suite", "name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select(
        F.col("suite").alias("_suite"), F.col("name").alias("_name"), F.col("day").alias("_day"),
        F.coalesce(F.sum("seconds").over(before), F.lit(0.0)).alias("_seconds"), F.coalesce(F.sum("times").over(before), F.lit(0)).alias("_times"),
    )
    # and on the day itself before the request; a run that finishes at the same moment comes after it
    requests = asked.select("suite", "name", "day", "at", "plan_id", F.lit(0.0).alias("seconds"), F.lit(0).alias("times"))
    on_day = timed.join(asked.select("suite", "day").distinct(), ["suite", "day"], "left_semi")
    results = on_day.select("suite", "name", "day", "at", F.lit(None).cast("long").alias("plan_id"), "seconds", F.lit(1).alias("times"))
    in_order = Window.partitionBy("suite", "name", "day").orderBy("at", "times").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = requests.union(results).withColumn("seconds", F.sum("seconds").over(in_order)).withColumn("so_far", F.sum("times").over(in_order)).filter("plan_id is not null")
    known = so_far.join(earlier, (F.col("suite") == F.col("_suite")) & _same("name", "_name") & (F.col("day") == F.col("_day")))
    known = known.select("plan_id", (F.col("seconds") + F.col("_seconds")).alias("seconds"), (F.col("so_far") + F.col("_times")).alias("times")).filter("times > 0")
    totals = known.groupBy("plan_id").agg(F.count(F.lit(1)).alias("tests"), F.sum(F.col("seconds") / F.col("times")).alias("estimated_seconds"))
    return plans.select("plan_id").join(totals, "plan_id", "left").select(
        "plan_id", F.coalesce("tests", F.lit(0)).alias("tests"), F.coalesce("estimated_seconds", F.lit(0.0)).alias("estimated_seconds")
    )


def test_breakages(test_runs: DataFrame) -> DataFrame:
    """Every unbroken series of failing runs of a test on a pull request, with the runs around it.

    A run fails a test when any of its results did, and passes it when none did
    and one succeeded; runs that do neither are passed over. ``last_good_run``,
    ``fixed_run`` and ``hours_broken`` are null where there is no such run.
    """
    r = test_runs.select("pr_number", "run_id", "commit_sha", "started_at", F.explode(results_array()).alias("r"))
    test = ["pr_number", "suite", "name"]
    runs = r.groupBy("pr_number", F.col("r.suite").alias("suite"), F.col("r.name").alias("name"), "run_id", "commit_sha", "started_at").agg(
        F.coalesce(F.bool_or(F.col("r.status") == "Failed"), F.lit(False)).alias("failed"), F.coalesce(F.bool_or(F.col("r.status") == "Succeeded"), F.lit(False)).alias("passed")
    ).filter("failed or passed")
    in_order = Window.partitionBy(*test).orderBy("started_at", "run_id")
    here = F.struct("run_id", "failed", "started_at")
    runs = runs.withColumn("before", F.lag(here).over(in_order)).withColumn("after", F.lead(here).over(in_order))
    runs = runs.withColumn("first", F.col("failed") & ~F.coalesce("before.failed", F.lit(False)))
    runs = runs.withColumn("series", F.count_if("first").over(in_order)).filter("failed")
    fixed = F.when(~F.col("after.failed"), F.col("after"))
    hours = (F.unix_micros(F.max(fixed["started_at"])) - F.unix_micros(F.min("started_at"))) / F.lit(3.6e9)
    return runs.groupBy(*test, "series").agg(
        F.max(F.when(F.col("first"), F.col("run_id"))).alias("first_failed_run"), F.max(F.when(F.col("first"), F.col("commit_sha"))).alias("commit_sha"),
        F.count(F.lit(1)).alias("failed_runs"), F.max(F.when(F.col("first"), F.col("before.run_id"))).alias("last_good_run"),
        F.max(fixed["run_id"]).alias("fixed_run"), hours.alias("hours_broken"),
    ).drop("series")


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
_RESULTS = """(
  SELECT *, UNNEST(json_transform(results, '[{"suite":"VARCHAR","name":"VARCHAR","status":"VARCHAR","duration_seconds":"DOUBLE"}]')) AS r
  FROM test_runs
)"""

PLAN_DURATION_ESTIMATE_SQL = f"""
WITH chosen AS (
  SELECT plan_id, requested_at, UNNEST(json_transform(must_run, '[{{"suite":"VARCHAR","name":"VARCHAR"}}]')) AS s FROM test_plans
  UNION ALL SELECT plan_id, requested_at, UNNEST(json_transform(should_run, '[{{"suite":"VARCHAR","name":"VARCHAR"}}]')) FROM test_plans
),
history AS (SELECT finished_at, r FROM {_RESULTS} WHERE r.status IN ('Succeeded', 'Failed') AND r.duration_seconds IS NOT NULL),
wanted AS (
  SELECT DISTINCT plan_id, requested_at, t.suite, t.name
  FROM chosen c JOIN (SELECT DISTINCT r.suite AS suite, r.name AS name FROM history) t ON t.suite = c.s.suite AND c.s.name IN ('*', t.name)
),
estimates AS (
  SELECT plan_id, w.suite, w.name, AVG(r.duration_seconds) AS seconds
  FROM wanted w JOIN history h ON h.r.suite = w.suite AND h.r.name IS NOT DISTINCT FROM w.name AND h.finished_at < w.requested_at GROUP BY ALL
)
SELECT plan_id, COUNT(e.plan_id) AS tests, COALESCE(SUM(seconds), 0) AS estimated_seconds FROM test_plans LEFT JOIN estimates e USING (plan_id) GROUP BY plan_id
"""

TEST_BREAKAGES_SQL = f"""
WITH judged AS (
  SELECT pr_number, r.suite AS suite, r.name AS name, run_id, commit_sha, started_at, COALESCE(bool_or(r.status = 'Failed'), FALSE) AS failed
  FROM {_RESULTS} GROUP BY ALL HAVING bool_or(r.status IN ('Failed', 'Succeeded'))
),
placed AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY pr_number, suite, name ORDER BY started_at, run_id) AS place FROM judged),
series AS (
  SELECT *, place - ROW_NUMBER() OVER (PARTITION BY pr_number, suite, name, failed ORDER BY place) AS series FROM placed
),
broken AS (
  SELECT pr_number, suite, name, MIN(place) AS low, MAX(place) AS high, COUNT(*) AS failed_runs FROM series WHERE failed GROUP BY pr_number, suite, name, series
)
SELECT b.pr_number, b.suite, b.name, f.run_id AS first_failed_run, f.commit_sha, failed_runs, g.run_id AS last_good_run, x.run_id AS fixed_run,
       (epoch_us(x.started_at) - epoch_us(f.started_at)) / 3.6e9 AS hours_broken
FROM broken b
JOIN placed f ON f.pr_number = b.pr_number AND f.suite IS NOT DISTINCT FROM b.suite AND f.name IS NOT DISTINCT FROM b.name AND f.place = low
LEFT JOIN placed g ON g.pr_number = b.pr_number AND g.suite IS NOT DISTINCT FROM b.suite AND g.name IS NOT DISTINCT FROM b.name AND g.place = low - 1
LEFT JOIN placed x ON x.pr_number = b.pr_number AND x.suite IS NOT DISTINCT FROM b.suite AND x.name IS NOT DISTINCT FROM b.name AND x.place = high + 1
"""
