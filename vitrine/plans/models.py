"""Model jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import models
from vitrine.sources.tables import read_table


def failure_category_model(spark: SparkSession, root: str) -> DataFrame:
    return models.failure_category_model(read_table(spark, root, "failure_reports"))


def suite_failure_model(spark: SparkSession, root: str) -> DataFrame:
    return models.suite_failure_model(read_table(spark, root, "test_runs"), read_table(spark, root, "pull_requests"))
