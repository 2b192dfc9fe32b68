"""Catalogue jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import catalog, checks
from vitrine.session import work_dir
from vitrine.sources import checkpoints, records
from vitrine.sources.tables import read_catalog, read_table


def _t(spark, root):
    return read_catalog(spark, root)


def list_categories(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.list_categories(t["categories"], t["products"])


def list_products(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.list_products(t["products"], t["categories"], t["reviews"], limit=50)


def product_details(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.product_details(t["products"], t["categories"], t["reviews"])


def list_reviews(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.list_reviews(t["products"], t["reviews"])


def list_orders(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.list_orders(t["shop_orders"], t["products"], limit=50)


def catalog_stats(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.catalog_stats(t["products"], t["categories"], t["reviews"], t["shop_orders"])


def discounted_products(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.discounted_products(t["products"], t["categories"], min_discount=0)


def related_products(spark: SparkSession, root: str) -> DataFrame:
    return catalog.related_products(_t(spark, root)["products"], k=5)


def search_products(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.search_products(t["products"], t["categories"], q=" Lamp ", limit=50)


def top_rated(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.top_rated(t["products"], t["categories"], t["reviews"], limit=10)


def product_cards(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.product_cards(t["products"], t["categories"], t["reviews"])


def product_cards_template(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.product_cards_template(t["products"], t["categories"])


def category_sections(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.category_sections(t["products"], t["categories"])


def category_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.category_report(t["categories"], t["products"], t["reviews"], t["shop_orders"])


def daily_orders_by_category(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.daily_orders_by_category(t["shop_orders"], t["products"], t["categories"])


def reviewer_activity(spark: SparkSession, root: str) -> DataFrame:
    return catalog.reviewer_activity(read_table(spark, root, "reviews"))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return catalog.product_recommendations(read_table(spark, root, "reviews"), read_table(spark, root, "products"))


def distinct_reviewers_approx(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.distinct_reviewers_approx(t["reviews"], t["products"])


def catalog_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the catalogue, write the four sections as JSON files, return the rows written."""
    t = _t(spark, root)
    out = work_dir(spark, "catalog-export")
    export = records.export_catalog(t["categories"], t["products"], t["reviews"], t["shop_orders"])
    export.write.parquet(f"{out}/rows")
    written = spark.read.parquet(f"{out}/rows")
    records.write_export(written, f"{out}/json")
    return written


def catalog_load_check(spark: SparkSession, root: str) -> DataFrame:
    """Read the tables with declared types, snapshot them, and write the violations."""
    t = _t(spark, root)
    out = work_dir(spark, "catalog-load-check")
    snapshot = checkpoints.CatalogStore(spark, f"{out}/catalog")
    snapshot.commit(t)
    current = snapshot.current()
    violations = checks.check_constraints(current["categories"], current["products"], current["reviews"], current["shop_orders"])
    violations.write.parquet(f"{out}/violations")
    return spark.read.parquet(f"{out}/violations")


CHECKPOINT_NAME = "before-load-1"


def checkpoint_save(spark: SparkSession, root: str, name: str = CHECKPOINT_NAME) -> DataFrame:
    """Save a named snapshot of the four tables; one row per table saved."""
    t = _t(spark, root)
    folder = work_dir(spark, "checkpoints")
    counts = checkpoints.save_checkpoint(spark, t, folder, name) or {}
    rows = [(name, table, int(n)) for table, n in sorted(counts.items())]
    return spark.createDataFrame(rows, "checkpoint string, table_name string, row_count bigint")


def checkpoint_restore(spark: SparkSession, root: str, name: str = CHECKPOINT_NAME) -> DataFrame:
    """Save the tables under ``name``, change the live catalogue, then restore it.

    The live catalogue is a versioned store; the restore commits the saved
    rows as a new complete version. Returns the row counts now current.
    """
    t = _t(spark, root)
    base = work_dir(spark, "checkpoint-restore")
    store = checkpoints.CatalogStore(spark, f"{base}/live")
    store.commit(t)
    checkpoints.save_checkpoint(spark, store.current(), f"{base}/checkpoints", name)
    live = store.current()
    changed = dict(live, reviews=live["reviews"].limit(0), shop_orders=live["shop_orders"].unionByName(live["shop_orders"]))
    store.commit(changed)
    counts = checkpoints.restore_checkpoint(store, f"{base}/checkpoints", name) or {}
    rows = [(table, int(n)) for table, n in sorted(counts.items())]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
