"""Ranks and top-k selections that stay distributed.

``top_k_per_group`` is a ``row_number`` window with a ``<= k`` filter, which Spark plans as a
partial ``WindowGroupLimit`` before the shuffle, so a hot group sends at most ``k`` rows per task.
``global_rank`` numbers every row of a large table without a single-partition window: it range
partitions and sorts, materialises that layout once, and adds per-partition offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.session import work_dir


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must break ties)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def global_rank(df: DataFrame, order: Sequence[Column], rank: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``rank`` following ``order``, a total order, over the whole table."""
    spark = df.sparkSession
    work_dir(spark)
    parts = partitions or max(1, spark.sparkContext.defaultParallelism)
    laid_out = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                .select("*", F.spark_partition_id().alias("_p"),
                        F.monotonically_increasing_id().alias("_m"))
                .checkpoint())
    sizes = laid_out.groupBy("_p").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_p", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_o"))
    local = F.col("_m") - F.shiftleft(F.col("_p").cast("bigint"), 33)
    ranked = laid_out.join(F.broadcast(offsets), "_p")
    return ranked.withColumn(rank, F.col("_o") + local + 1).drop("_p", "_m", "_o")
