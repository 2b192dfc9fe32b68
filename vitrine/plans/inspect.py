"""Physical-plan checks for jobs meant to run on large inputs."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame


def plan_text(df: DataFrame) -> str:
    """The physical plan Spark would run (the initial adaptive plan)."""
    return df._jdf.queryExecution().executedPlan().toString()


def plan_problems(df: DataFrame, allow_single_partition: bool = False) -> list[str]:
    """Plan features that do not scale: cartesian products, row-at-a-time
    Python UDFs and (unless allowed) exchanges into a single partition."""
    text = plan_text(df)
    problems = []
    if "CartesianProduct" in text:
        problems.append("cartesian product")
    if "BatchEvalPython" in text:
        problems.append("row-at-a-time Python UDF")
    if not allow_single_partition and "SinglePartition" in text:
        problems.append("exchange into a single partition")
    return problems


def read_columns(df: DataFrame, table: str) -> list[list[str]]:
    """Columns each scan of ``table`` reads (one list per scan)."""
    text = plan_text(df)
    out = []
    for m in re.finditer(r"FileScan parquet[^\n]*?Location: [^\n]*?" + re.escape(table) + r"\.parquet[^\n]*?ReadSchema: struct<([^>\n]*)>", text):
        out.append([c.split(":")[0] for c in re.split(r",(?![^<]*>)", m.group(1))])
    return out
