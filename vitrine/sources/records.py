"""JSON records as the service returns them, and the full catalogue export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import ordering
from vitrine.sources.tables import distinct_by_id

# Options that make to_json keep null members and write instants with their offset.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"}


def json_record(*cols: Column) -> Column:
    """One JSON object per row: decimals as numbers, ISO instants with offset, nulls kept."""
    return F.to_json(F.struct(*cols), JSON_OPTIONS)


def to_json_records(df: DataFrame) -> DataFrame:
    """Serialise every row to one JSON text column ``record``."""
    return df.select(json_record(*[F.col(c) for c in df.columns]).alias("record"))


def export_catalog(categories: DataFrame, products: DataFrame, reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """The full catalogue dump as (section, position, id, record) rows.

    products: oldest first, with category name; categories: by name; reviews
    of existing products with product name, oldest first; and the order total.
    """
    zero = F.lit(0).cast("decimal(5,2)")
    cats = categories.select(F.col("id").alias("_cid"), F.col("name").alias("category_name"))
    p = products.join(cats, products["category_id"] == cats["_cid"], "left")
    oldest_first = [F.col("created_at").asc_nulls_last(), F.col("id").asc()]
    p = ordering.positions(p, oldest_first)
    prod_rows = p.select(
        F.lit("products").alias("section"), "position", "id",
        json_record(
            "id", "name", "description", "price", "stock",
            F.coalesce("discount_pct", zero).alias("discount_pct"), "created_at", "category_name",
        ).alias("record"),
    )
    # the category table is small and fixed: a single ordered window is enough
    cw = Window.orderBy(F.col("name").asc(), F.col("id").asc())
    cat_rows = categories.select(
        F.lit("categories").alias("section"), F.row_number().over(cw).cast("int").alias("position"), "id",
        json_record("id", "name", "slug").alias("record"),
    )
    names = products.select(F.col("id").alias("_pid"), F.col("name").alias("product_name"))
    rv = distinct_by_id(reviews).join(names, F.col("product_id") == F.col("_pid"))
    rv = ordering.positions(rv, oldest_first)
    rev_rows = rv.select(
        F.lit("reviews").alias("section"), "position", "id",
        json_record("id", "product_id", "product_name", "author", "rating", "comment", "created_at").alias("record"),
    )
    total = orders.agg(F.count_distinct("id").alias("total_orders")).select(
        F.lit("total_orders").alias("section"), F.lit(1).alias("position"), F.lit(None).cast("long").alias("id"),
        json_record("total_orders").alias("record"),
    )
    return prod_rows.unionByName(cat_rows).unionByName(rev_rows).unionByName(total)


def write_export(export: DataFrame, path: str) -> None:
    """Write each section as JSON-lines text files below ``path/section=<name>``."""
    (
        export.sortWithinPartitions("section", "position")
        .select("section", "record")
        .write.mode("overwrite")
        .partitionBy("section")
        .text(path)
    )
