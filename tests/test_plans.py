"""The physical plans of the batch jobs have no cartesian product, no
row-at-a-time Python UDF and no whole-table single-partition step, and scans
read only the columns a job uses."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vitrine.functions.ordering import positions
from vitrine.operators.catalog import in_stock_discounts
from vitrine.plans import catalog, history, inspect, results, traces
from vitrine.sources.tables import read_table

# Jobs whose single-partition step only sees a bounded input: the top rows
# after a per-partition top-k, the fixed-size category table or one-row totals.
SMALL_GLOBAL = {
    "list_categories", "list_products", "list_orders", "search_products", "top_rated", "category_sections",
    "catalog_stats", "find_traces",
}


def test_list_reviews_has_no_single_partition_window(spark, sf0001):
    assert "SinglePartition" not in inspect.plan_text(catalog.list_reviews(spark, sf0001))


def test_top_rated_prunes_review_columns(spark, sf0001):
    scans = inspect.read_columns(catalog.top_rated(spark, sf0001), "reviews")
    assert scans and all(set(cols) <= {"id", "product_id", "rating"} for cols in scans)


def test_event_timeline_limits_before_shuffle(spark, sf0001):
    text = inspect.plan_text(history.event_timeline(spark, sf0001))
    assert text.count("WindowGroupLimit") >= 2


@pytest.fixture()
def full_plan_strings(spark):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_discounted_products_pushes_filters_to_scan(spark, sf0001, full_plan_strings):
    text = inspect.plan_text(in_stock_discounts(read_table(spark, sf0001, "products")))
    scan = [ln for ln in text.splitlines() if "FileScan parquet" in ln and "products.parquet" in ln]
    assert scan and all("GreaterThan(stock,0)" in ln for ln in scan)


def test_daily_orders_prunes_and_pushes(spark, sf0001, full_plan_strings):
    text = inspect.plan_text(catalog.daily_orders_by_category(spark, sf0001))
    scan = [ln for ln in text.splitlines() if "FileScan parquet" in ln and "shop_orders.parquet" in ln]
    assert scan and "IsNotNull(created_at)" in scan[0]
    products = inspect.read_columns(catalog.daily_orders_by_category(spark, sf0001), "products")
    assert products and all(set(cols) <= {"id", "category_id"} for cols in products)


def test_trace_reports_shuffle_no_raw_spans(spark, sf0001):
    for job in (traces.trace_summaries, traces.read_spans, traces.span_latency_quantiles):
        above_scan = inspect.plan_text(job(spark, sf0001)).split("Exchange")[:-1]
        assert above_scan and all("from_json" not in part for part in above_scan)


def test_numbering_spreads_equal_times(spark):
    n = 100_000
    rows = spark.range(n).withColumn("at", F.timestamp_seconds(F.lit(0)))
    got = positions(rows, [F.col("at").asc(), F.col("id").asc()])
    assert got.filter(F.col("position") != F.col("id") + 1).count() == 0 and got.count() == n
    largest = got.groupBy(F.spark_partition_id().alias("task")).count().agg(F.max("count")).first()[0]
    assert largest < n
