"""Sort keys and skew-safe positions.

A plain ``row_number()`` over a whole table runs in one task, and one over a
hot group (one product holding a tenth of all reviews) runs that group in one
task. ``positions`` instead deals the rows into ranges of their full order,
which ends with a key and so has no ties, numbers each range in a task of its
own, and adds the rows of all earlier ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import materialize


def positions(df: DataFrame, order: Sequence[Column], partition_by: Sequence[str] = (), name: str = "position", kind: str = "int") -> DataFrame:
    """Add a 1-based ``name`` column of type ``kind``: the row's place in ``order`` within ``partition_by``.

    The order must be total (end with a key). Rows are shuffled once: each
    range is sorted where it lands and written with every row's place in it,
    and the places of a group then move by what earlier ranges hold of it.
    """
    spark, parts = df.sparkSession, list(partition_by)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartitionByRange(ranges, *parts, *order).sortWithinPartitions(*parts, *order)
    place = F.monotonically_increasing_id()  # the range in the upper bits, then the place in it
    dealt = materialize(dealt.withColumn("_place", place).withColumn("_range", F.spark_partition_id()), "ordered-ranges")
    counts = dealt.groupBy(*parts, "_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    if parts:
        before = Window.partitionBy(*parts).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        shifts = counts.select(*parts, "_range", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    else:
        rows = sorted(counts.select("_range", "_n", "_first").collect())  # one row per range
        sums = accumulate((r["_n"] for r in rows), initial=0)
        shifts = spark.createDataFrame([(r["_range"], n - r["_first"]) for r, n in zip(rows, sums, strict=False)], "_range int, _shift long")
    keys = [*parts, "_range"]
    shifts = shifts.toDF(*(f"_at_{c}" for c in keys), "_shift")
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_at_{c}")) for c in keys))  # a null group is a group too
    return dealt.join(shifts, same).select(*df.columns, (F.col("_place") + F.col("_shift") + 1).cast(kind).alias(name))


def top_positions(
    df: DataFrame,
    order: Sequence[Column],
    limit: int,
    partition_by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Keep the first ``limit`` rows per group and number them.

    The filter on ``row_number() <= limit`` is planned as a ``WindowGroupLimit``
    that also runs before the shuffle, so each task ships at most ``limit``
    rows per group and a hot group costs no more than a cold one.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= limit)


def utf16_key(col: Column) -> Column:
    """A binary sort key that orders text by UTF-16 code units."""
    return F.encode(col, "UTF-16BE")


def global_top(df: DataFrame, order: Sequence[Column], limit: int, name: str = "rank") -> DataFrame:
    """The first ``limit`` rows of the whole table in ``order``, numbered from 1.

    Planned as a per-partition top-k followed by one merge of at most
    ``limit`` rows per partition (``TakeOrderedAndProject``); only the final
    ``limit`` rows are numbered.
    """
    limited = df.orderBy(*order).limit(limit)
    return limited.withColumn(name, F.row_number().over(Window.orderBy(*order)))
