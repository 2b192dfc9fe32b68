"""Trace jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import traces as ops
from vitrine.sources.tables import read_table


def _traces(spark, root):
    return read_table(spark, root, "traces")


def read_spans(spark: SparkSession, root: str) -> DataFrame:
    return ops.read_spans(_traces(spark, root))


def list_services(spark: SparkSession, root: str) -> DataFrame:
    return ops.list_services(_traces(spark, root))


def find_traces(spark: SparkSession, root: str) -> DataFrame:
    return ops.find_traces(
        _traces(spark, root), service="storefront-api", now="2026-07-01T00:00:00Z",
        lookback="30d", tags={"error": "true"}, limit=10,
    )


def trace_summaries(spark: SparkSession, root: str) -> DataFrame:
    return ops.trace_summaries(_traces(spark, root))


def span_details(spark: SparkSession, root: str) -> DataFrame:
    return ops.span_details(_traces(spark, root))


def span_log_messages(spark: SparkSession, root: str) -> DataFrame:
    return ops.span_log_messages(_traces(spark, root))


def service_error_rates(spark: SparkSession, root: str) -> DataFrame:
    return ops.service_error_rates(_traces(spark, root))


def operation_latency(spark: SparkSession, root: str) -> DataFrame:
    return ops.operation_latency(_traces(spark, root))


def http_status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return ops.http_status_breakdown(_traces(spark, root))


def span_depths(spark: SparkSession, root: str) -> DataFrame:
    return ops.span_depths(_traces(spark, root))


def trace_critical_path(spark: SparkSession, root: str) -> DataFrame:
    return ops.trace_critical_path(_traces(spark, root))


def service_dependencies(spark: SparkSession, root: str) -> DataFrame:
    return ops.service_dependencies(_traces(spark, root))


def span_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ops.span_latency_quantiles(_traces(spark, root))


def operation_self_time(spark: SparkSession, root: str) -> DataFrame:
    return ops.operation_self_time(_traces(spark, root))
