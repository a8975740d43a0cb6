"""Distributed dense numbering of a table in a total order.

``row_number()`` over an unpartitioned window moves every row into one
task.  Instead the table is range-partitioned and sorted by Spark, the sorted
result is checkpointed (range boundaries come from sampling, so they must be
fixed before the table is read twice), and each partition adds the number of
rows in the partitions before it to its local row numbers.  Only one count
per partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


class TooManyRows(ValueError):
    pass


def number_rows(
    df: DataFrame, order: list[Column], name: str = "idx", start: int = 0, max_value: int | None = None
) -> DataFrame:
    """``df`` plus a bigint column ``name`` = start, start+1, ... in ``order``.

    ``order`` must be a total order (end it with a unique key) for the
    numbering to be deterministic.  Raises :class:`TooManyRows` when a number
    would exceed ``max_value``.
    """
    spark = df.sparkSession
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    sizes = sorted((r["_pid"], r["n"]) for r in tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], start
    for pid, n in sizes:
        offsets.append((pid, total))
        total += n
    if max_value is not None and total - 1 > max_value:
        raise TooManyRows(f"{total - start} rows need numbers beyond {max_value}")
    offset_table = spark.createDataFrame(
        offsets or [(0, start)],
        T.StructType([T.StructField("_pid", T.IntegerType()), T.StructField("_offset", T.LongType())]),
    )
    local_row = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return tagged.join(F.broadcast(offset_table), "_pid").select(
        *df.columns, (F.col("_offset") + local_row).alias(name)
    )


def running_total(df: DataFrame, order: list[Column], value: str, name: str = "before") -> DataFrame:
    """``df`` plus ``name`` = sum of ``value`` over all rows before this one in ``order``.

    Same scheme as :func:`number_rows`: a materialised range-partitioned sort,
    a running sum inside each sorted partition, and per-partition offsets --
    one total per partition reaches the driver.
    """
    spark = df.sparkSession
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    sums = sorted(
        (r["_pid"], r["s"] or 0)
        for r in tagged.groupBy("_pid").agg(F.sum(value).alias("s")).collect()
    )
    offsets, total = [], 0
    for pid, s in sums:
        offsets.append((pid, total))
        total += s
    offset_table = spark.createDataFrame(
        offsets or [(0, 0)],
        T.StructType([T.StructField("_pid", T.IntegerType()), T.StructField("_offset", T.LongType())]),
    )
    local = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum(value).over(local), F.lit(0))
    return tagged.join(F.broadcast(offset_table), "_pid").select(*df.columns, (F.col("_offset") + within).alias(name))
