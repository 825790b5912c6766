"""Ordered outputs with a 1-based ``position`` column.

Top-k outputs keep only k rows per task before a single small merge
(``TakeOrderedAndProject``), so numbering them in one partition is cheap.
Unbounded ordered outputs are numbered without ever moving all rows into
one task: range-partition and sort, checkpoint the result so partition
contents are fixed, count rows per partition (one row per partition), and
add each partition's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.session import shared_root


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows in ``order`` with their position, position first."""
    limited = df.orderBy(*order).limit(k)
    numbered = limited.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return numbered.select("position", *[c for c in df.columns])


def number_rows(df: DataFrame, order: list[Column]) -> DataFrame:
    """All rows in ``order`` with their position; no single-task step over the rows."""
    spark = df.sparkSession
    shared_root(spark)
    ordered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    fixed = ordered.checkpoint(eager=True)
    starts = (fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
              .withColumn("_offset", F.coalesce(
                  F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0))))
    numbered = fixed.join(F.broadcast(starts), "_pid").withColumn(
        "position", (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int"))
    return numbered.select("position", *df.columns)
