"""What preview environments cost and how much they need at once.

An environment stands from the moment it was provisioned until it expired, or
until ``now`` while it has not.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.timeutil import instant_lit
from vitrine.session import materialize

# CPU of each resource tier in thousandths of a core.
TIER_MILLICORES = {"small": 250, "medium": 500, "large": 2000}
DEFAULT_TIER = "medium"
_MINUTE, _DAY = 60_000_000, 86_400_000_000


def _millicores() -> Column:
    """CPU of a row's tier; null for an unknown one."""
    tier = F.coalesce("resource_tier", F.lit(DEFAULT_TIER))
    return F.coalesce(*(F.when(tier == name, F.lit(m).cast("long")) for name, m in TIER_MILLICORES.items()))


def _end(now: str | datetime) -> Column:
    return F.unix_micros(F.coalesce("expired_at", instant_lit(now)))


def environment_cost(previews: DataFrame, now: str | datetime) -> DataFrame:
    """Per environment the minutes it stood and its CPU-minutes, with the total of its pull request."""
    stood = F.greatest(_end(now) - F.unix_micros("provisioned_at"), F.lit(0))
    cost = previews.select(
        "preview_id", "pr_number", "environment",
        F.coalesce(F.when(F.col("provisioned_at").isNotNull(), stood / F.lit(float(_MINUTE))), F.lit(0.0)).alias("minutes"),
        _millicores().alias("_millicores"),
    ).withColumn("cpu_minutes", F.col("minutes") * F.col("_millicores") / F.lit(1000.0))
    total = F.sum("cpu_minutes").over(Window.partitionBy("pr_number"))
    return cost.drop("_millicores").withColumn("pr_cpu_minutes", total)


def environment_capacity(previews: DataFrame, now: str | datetime) -> DataFrame:
    """Per UTC day the most environments, and the most CPU, in use at one moment.

    Arrivals and departures are summed per moment, then per minute, so that a
    day's running totals pass over at most 1,440 rows however many
    environments there are. Those that stand at midnight arrive anew with it.
    """
    stands = previews.select(
        F.unix_micros("provisioned_at").alias("start"), _end(now).alias("end"), F.coalesce(_millicores(), F.lit(0)).alias("cpu")
    ).filter("start < end")
    first, last = (F.col(c) - F.pmod(c, F.lit(_DAY)) for c in ("start", "last"))
    days = stands.withColumn("last", F.col("end") - 1).select("start", "end", "cpu", F.explode(F.sequence(first, last, F.lit(_DAY))).alias("day"))
    changes = F.array(
        F.struct(F.greatest("start", "day").alias("at"), F.lit(1).alias("n"), F.col("cpu")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("n"), (-F.col("cpu")).alias("cpu")),
    )
    moments = days.select("day", F.explode(changes).alias("c")).select("day", "c.*").filter(F.col("at") < F.col("day") + _DAY)
    moments = moments.groupBy("day", "at").agg(F.sum("n").alias("n"), F.sum("cpu").alias("cpu"))

    inside = Window.partitionBy("day", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.withColumn("minute", F.col("at") - F.pmod("at", F.lit(_MINUTE))).select(
        "day", "minute", "n", "cpu", F.sum("n").over(inside).alias("n_now"), F.sum("cpu").over(inside).alias("cpu_now")
    )
    minutes = running.groupBy("day", "minute").agg(
        F.sum("n").alias("n"), F.sum("cpu").alias("cpu"), F.max("n_now").alias("n_top"), F.max("cpu_now").alias("cpu_top")
    )
    before = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    tops = minutes.select("day", *((F.coalesce(F.sum(c).over(before), F.lit(0)) + F.col(f"{c}_top")).alias(c) for c in ("n", "cpu")))
    return tops.groupBy("day").agg(F.max("n").alias("peak_environments"), F.max("cpu").alias("peak_millicores")).withColumn(
        "day", F.date_from_unix_date((F.col("day") / F.lit(_DAY)).cast("int"))
    )


# Reference SQL (DuckDB dialect) over the previews table, used by the tests.
_STANDING = """
SELECT *, COALESCE(expired_at, TIMESTAMPTZ '2026-07-01 00:00:00+00') AS until,
       CASE COALESCE(resource_tier, 'medium') WHEN 'small' THEN 250 WHEN 'medium' THEN 500 WHEN 'large' THEN 2000 END AS millicores
FROM previews
"""

ENVIRONMENT_COST_SQL = f"""
SELECT *, SUM(cpu_minutes) OVER (PARTITION BY pr_number) AS pr_cpu_minutes
FROM (
  SELECT preview_id, pr_number, environment, minutes, minutes * millicores / 1000.0 AS cpu_minutes
  FROM (SELECT *, CASE WHEN provisioned_at < until THEN (epoch_us(until) - epoch_us(provisioned_at)) / 6e7 ELSE 0 END AS minutes FROM ({_STANDING}))
)
"""

ENVIRONMENT_CAPACITY_SQL = f"""
WITH standing AS (SELECT provisioned_at AS a, until AS b, COALESCE(millicores, 0) AS cpu FROM ({_STANDING}) WHERE provisioned_at < until),
days AS (SELECT DISTINCT UNNEST(generate_series(date_trunc('day', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d FROM standing),
moments AS (SELECT DISTINCT d, GREATEST(a, d) AS t FROM days JOIN standing ON a < d + INTERVAL 1 DAY AND b > d)
SELECT CAST(d AS DATE) AS day, MAX(n) AS peak_environments, MAX(cpu) AS peak_millicores
FROM (SELECT d, t, COUNT(*) AS n, SUM(cpu) AS cpu FROM moments JOIN standing ON a <= t AND b > t GROUP BY d, t)
GROUP BY d
"""


def record_owners(records: DataFrame, previews: DataFrame, key: str) -> DataFrame:
    """``id, preview_id, removed`` for every one of ``records(id, at, <key>)``.

    The owner is the environment with the same ``key`` that was created last
    before the record; each environment owns the time until the next one, so a
    record meets at most one. It is removed when its owner is gone.
    """
    order = Window.partitionBy(key).orderBy("created_at", "preview_id")
    spans = previews.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), "preview_id", F.col("expired_at").isNotNull().alias("gone"), F.col("created_at").alias("_from"), F.lead("created_at").over(order).alias("_until")
    )
    owned = (F.col(key) == F.col("_key")) & (F.col("at") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("at") < F.col("_until")))
    return records.join(spans, owned, "left").select("id", "preview_id", F.coalesce("gone", F.lit(False)).alias("removed"))


def preview_teardown(previews: DataFrame, test_plans: DataFrame, test_runs: DataFrame, events: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """The three tables without the records of environments that are gone, and ``table_name, id, preview_id, removed`` for every record."""
    sources = {
        "test_plans": (test_plans, "plan_id", "requested_at", "pr_number", F.col("change_id")),
        "test_runs": (test_runs, "run_id", "started_at", "pr_number", F.col("pr_number")),
        "lifecycle_events": (events, "event_id", "occurred_at", "environment", F.col("environment")),
    }
    parts = []
    for name, (table, id_, at, key, value) in sources.items():
        records = table.select(F.col(id_).alias("id"), F.col(at).alias("at"), value.alias(key))
        if name == "lifecycle_events":  # delivered again, an event is still one record
            records = records.dropDuplicates(["id"])
        parts.append(record_owners(records, previews, key).select(F.lit(name).alias("table_name"), "id", "preview_id", "removed"))
    verdicts = materialize(parts[0].union(parts[1]).union(parts[2]), "teardown")
    gone = verdicts.filter("removed")
    kept = {
        name: table.join(gone.filter(F.col("table_name") == name).select(F.col("id").alias(id_)), id_, "left_anti").select(*table.columns)
        for name, (table, id_, *_) in sources.items()
    }
    return kept, verdicts


PREVIEW_TEARDOWN_SQL = """
WITH records AS (
  SELECT 'test_plans' AS table_name, plan_id AS id, requested_at AS at, change_id AS pr_number, NULL AS environment FROM test_plans
  UNION ALL SELECT 'test_runs', run_id, started_at, pr_number, NULL FROM test_runs
  UNION ALL SELECT DISTINCT 'lifecycle_events', event_id, occurred_at, NULL, environment FROM lifecycle_events
),
owned AS (
  SELECT r.table_name, r.id, arg_max(p, (p.created_at, p.preview_id)) AS owner
  FROM records r LEFT JOIN previews p ON (p.pr_number = r.pr_number OR p.environment = r.environment) AND p.created_at <= r.at GROUP BY ALL
)
SELECT table_name, id, owner.preview_id AS preview_id, owner.expired_at IS NOT NULL AS removed FROM owned
"""
