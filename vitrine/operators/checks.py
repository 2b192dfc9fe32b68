"""Integrity rules of the catalogue tables.

Parquet files enforce no key or check constraint, so ``check_constraints``
lists every row that breaks one of the rules the database declares.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.sources.schemas import NOT_NULL

_COLS = ["table_name", "row_id", "rule", "column_name"]


def _rows(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), F.col("id").cast("long").alias("row_id"),
        F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
    )


def check_constraints(categories: DataFrame, products: DataFrame, reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per distinct (table_name, row_id, rule, column_name) violation.

    Rules: primary_key (an id on several rows), not_null, unique (categories
    slug), foreign_key (category, product references) and check (rating 1..5).
    """
    tables = {"categories": categories, "products": products, "reviews": reviews, "shop_orders": orders}
    parts = []
    for name, df in tables.items():
        dup = df.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        parts.append(_rows(dup, name, "primary_key", "id"))
        for col in NOT_NULL[name]:
            parts.append(_rows(df.filter(F.col(col).isNull()), name, "not_null", col))
    slug_dups = categories.filter(F.col("slug").isNotNull()).groupBy("slug").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    parts.append(_rows(categories.join(slug_dups.select("slug"), "slug", "left_semi"), "categories", "unique", "slug"))
    cat_ids = categories.select(F.col("id").alias("category_id")).filter(F.col("category_id").isNotNull())
    prod_ids = products.select(F.col("id").alias("product_id")).filter(F.col("product_id").isNotNull())
    orphan_products = products.filter(F.col("category_id").isNotNull()).join(cat_ids, "category_id", "left_anti")
    parts.append(_rows(orphan_products, "products", "foreign_key", "category_id"))
    orphan_reviews = reviews.filter(F.col("product_id").isNotNull()).join(prod_ids, "product_id", "left_anti")
    parts.append(_rows(orphan_reviews, "reviews", "foreign_key", "product_id"))
    orphan_orders = orders.filter(F.col("product_id").isNotNull()).join(prod_ids, "product_id", "left_anti")
    parts.append(_rows(orphan_orders, "shop_orders", "foreign_key", "product_id"))
    parts.append(_rows(reviews.filter(~F.col("rating").between(1, 5)), "reviews", "check", "rating"))
    return reduce(DataFrame.unionByName, parts).distinct()
