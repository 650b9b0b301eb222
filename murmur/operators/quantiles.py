"""Exact quantiles per group without a buffer of the group's values.

Equal values are counted first. The distinct values are then sorted over range partitions, and each
learns its positions from the counts before it, so a group that holds a third of all rows is
spread over many tasks and no task ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.session import fresh_dir

VALUES_PER_SLICE = 1_000_000


def quantiles(rows: DataFrame, group: str, value: str, fractions: Sequence[float]) -> DataFrame:
    """``(group, q)``: per group an array with the quantile of each fraction, as doubles.

    A quantile at position ``fraction * (n - 1)`` between two sorted values is interpolated linearly.
    Nulls don't count; a group without other values has no row.
    """
    spark = rows.sparkSession
    path = fresh_dir(spark, "quantiles")
    (rows.where(F.col(value).isNotNull()).groupBy(F.col(group).alias("g"), F.col(value).cast("double").alias("v"))
     .agg(F.count(F.lit(1)).alias("c")).write.parquet(f"{path}/counts"))
    counts = spark.read.parquet(f"{path}/counts")
    slices = counts.count() // VALUES_PER_SLICE + spark.sparkContext.defaultParallelism
    (counts.repartitionByRange(slices, "g", "v").withColumn("slice", F.spark_partition_id()).write.parquet(f"{path}/slices"))
    counts = spark.read.parquet(f"{path}/slices")

    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (counts.groupBy("slice").agg(F.sum("c").alias("c"))
              .select("slice", F.coalesce(F.sum("c").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy("slice").orderBy("g", "v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.withColumn("end", F.sum("c").over(within)).join(F.broadcast(starts), "slice").select(
        "g", "v", "c", (F.col("start") + F.col("end")).alias("end"))
    groups = placed.groupBy("g").agg(F.sum("c").alias("n"), F.min(F.col("end") - F.col("c")).alias("first"))
    sought = placed.join(groups.withColumnRenamed("g", "of"), F.col("g").eqNullSafe(F.col("of"))).withColumn(
        "end", F.col("end") - F.col("first"))

    def at(position):
        return F.max(F.when((position < F.col("end")) & (position >= F.col("end") - F.col("c")), F.col("v")))

    found = []
    for fraction in fractions:
        position = F.lit(fraction) * (F.col("n") - 1)
        low, high = at(F.floor(position)), at(F.ceil(position))
        found.append(low + (high - low) * F.max(position - F.floor(position)))
    return sought.groupBy("g").agg(F.array(*found).alias("q")).withColumnRenamed("g", group)
