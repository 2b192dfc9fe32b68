"""Table readers. Every table is one parquet dataset below a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.schemas import CATALOG


# CSV marker for a null field (the PostgreSQL COPY convention).
CSV_NULL = "\\N"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the parquet scan."""
    return spark.read.parquet(table_path(root, name))


def read_catalog(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The four catalogue tables with their declared column types.

    Columns are cast to the declared types, so a file that stores an id as
    int or a timestamp without zone still reads with the catalogue schema.
    ``fmt`` may be ``parquet``, ``json`` or ``csv`` (with a header row, outer
    spaces kept, and nulls written as ``\\N`` so they differ from empty text).
    """
    out = {}
    for name, schema in CATALOG.items():
        if fmt == "parquet":
            raw = spark.read.parquet(table_path(root, name))
        elif fmt == "json":
            raw = spark.read.schema(schema).json(f"{root.rstrip('/')}/{name}.json")
        elif fmt == "csv":
            raw = (
                spark.read.schema(schema).option("header", True).option("multiLine", True)
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                .option("nullValue", CSV_NULL).option("emptyValue", "")
                .csv(f"{root.rstrip('/')}/{name}.csv")
            )
        else:
            raise ValueError(f"unknown format {fmt!r}")
        out[name] = raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return out


def read_catalog_jdbc(
    spark: SparkSession, url: str, properties: dict | None = None, num_partitions: int = 8, names: dict[str, str] | None = None
) -> dict[str, DataFrame]:
    """The four catalogue tables from a database over JDBC, typed as declared.

    Each table is read as ``num_partitions`` parallel range scans of its id,
    with bounds taken from a min/max query the database answers itself;
    ``properties`` carries the driver class and credentials, ``names`` the
    database's name of a table where it differs (orders are kept in ``orders``).
    """
    props, names = dict(properties or {}), {"shop_orders": "orders"} | (names or {})
    out = {}
    for name, schema in CATALOG.items():
        stored = names.get(name, name)
        bounds = spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {stored}) b", properties=props).first()
        if bounds is None or bounds["lo"] is None:
            df = spark.read.jdbc(url, stored, properties=props)
        else:
            df = spark.read.jdbc(
                url, stored, column="id", lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                numPartitions=num_partitions, properties=props,
            )
        out[name] = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return out


def distinct_by_id(df: DataFrame, key: str = "id") -> DataFrame:
    """Drop repeated copies of a row that share its id.

    Tables where equal ids mean identical copies (reviews, lifecycle events,
    traces) are reduced to one row per id. The shuffle is on the id, which is
    uniform, and the partial aggregate removes most copies map-side.
    """
    return df.dropDuplicates([key])
