"""Results of a stream that are replaced as it goes on.

Every micro-batch writes the keys it changed under its own number, so a batch
that is run again after a failure replaces itself. Now and then the current
rows are written whole; readers take the newest such snapshot and only the
batches after it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.sources import fs

SNAPSHOT_EVERY = 50


def _numbered(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the finished parts below a folder."""
    names = [name for name in fs.list_dirs(spark, folder) if name.isdigit()]
    return sorted(int(n) for n in names if fs.exists(spark, f"{folder}/{n}/_SUCCESS"))


def current(spark: SparkSession, sink: str, keys: list[str], until: int | None = None) -> DataFrame | None:
    """The latest published row of every key (up to batch ``until``); nothing before the first batch."""
    snapshots = [n for n in _numbered(spark, f"{sink}/snapshots") if until is None or n < until]
    batches = [n for n in _numbered(spark, f"{sink}/batches") if (until is None or n <= until) and (not snapshots or n > snapshots[-1])]
    paths = [f"{sink}/snapshots/{snapshots[-1]}"] if snapshots else []
    paths += [f"{sink}/batches/{n}" for n in batches]
    if not paths:
        return None
    newest = Window.partitionBy(*keys).orderBy(F.col("_batch").desc())
    return spark.read.parquet(*paths).withColumn("_place", F.row_number().over(newest)).filter("_place = 1").drop("_place", "_batch")


def publisher(sink: str, keys: list[str], every: int = SNAPSHOT_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer; each batch must hold at most one row for a key."""

    def publish(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        batch.withColumn("_batch", F.lit(number).cast("long")).write.mode("overwrite").parquet(f"{sink}/batches/{number}")
        if number % every == every - 1:
            rows = current(spark, sink, keys, until=number)
            rows.withColumn("_batch", F.lit(number).cast("long")).write.mode("overwrite").parquet(f"{sink}/snapshots/{number}")

    return publish
