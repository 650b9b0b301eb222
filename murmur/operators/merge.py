"""Incremental table maintenance: keep-latest upserts and whole-month replacement.

Merges only append, and reading picks the rows that count. A batch costs its own size whatever the
table holds, a reader never sees half a merge, and merging something twice changes nothing.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from murmur.operators.graph import latest_versions
from murmur.operators.joins import broadcast_if_small
from murmur.operators.quality import validate_comments

DELIVERIES = "month date, delivery long, load string"


def _last(spark: SparkSession, path: str, column: str) -> int:
    """The greatest ``column`` of a table, 0 if there is none yet."""
    try:
        return int(spark.read.parquet(path).agg(F.max(column)).first()[0] or 0)
    except AnalysisException:
        return 0


def upsert_latest(batch: DataFrame, table_path: str, key: str = "user_id", version: str = "updated_at",
                  every: int = 32) -> None:
    """Merge ``batch`` into a table that keeps the newest row per ``key``.

    After ``every`` merges the current rows are written as one load, and readers leave out all loads
    before it. That load is recorded in ``_whole`` only once it is complete. One merge may run at a time.
    """
    spark = batch.sparkSession
    load = _last(spark, table_path, "load") + 1
    latest_versions(batch, key, version).write.parquet(f"{table_path}/load={load}")
    if load - _last(spark, f"{table_path}/_whole", "from_load") >= every:
        current_rows(spark, table_path, key, version).write.parquet(f"{table_path}/load={load + 1}")
        spark.range(load + 1, load + 2).toDF("from_load").write.mode("append").parquet(f"{table_path}/_whole")


def current_rows(spark: SparkSession, table_path: str, key: str = "user_id", version: str = "updated_at") -> DataFrame:
    """The upserted table: the newest row per key. A filter on the key reaches the scan.

    Loads before the last whole one are not read and may be removed.
    """
    first = _last(spark, f"{table_path}/_whole", "from_load")
    return latest_versions(spark.read.parquet(table_path).where(F.col("load") >= first).drop("load"), key, version)


def _deliveries(spark: SparkSession, table_path: str) -> DataFrame:
    try:
        return spark.read.schema(DELIVERIES).parquet(f"{table_path}/deliveries")
    except AnalysisException:
        return spark.createDataFrame([], DELIVERIES)


def merge_month_dump(dump: DataFrame, month: date, table_path: str, quarantine_path: str) -> None:
    """Replace the comments of ``month`` (its first day, UTC) with the valid rows of ``dump``.

    A dump without valid rows leaves the month empty. Invalid rows go to ``quarantine_path`` with a
    reason, under the name of their load; valid rows of other months are left out. The delivery is
    recorded after its rows are written, so an interrupted merge leaves the table as it was. One
    merge may run at a time.
    """
    spark = dump.sparkSession
    load = f"dump-{uuid.uuid4().hex}"
    # Both writes need the dump, which may be a query over far more rows than it returns, so it is run once.
    # The column tells this copy from one that the caller may keep.
    arrived = dump.withColumn("load", F.lit(load)).persist(StorageLevel.DISK_ONLY)
    try:
        clean, bad = validate_comments(arrived.drop("load"))
        clean.where(F.col("month") == F.lit(month)).write.parquet(f"{table_path}/rows/load={load}")
        bad.write.parquet(f"{quarantine_path}/load={load}")
    finally:
        arrived.unpersist()
    last = _deliveries(spark, table_path).agg(F.max("delivery")).first()[0] or 0
    spark.createDataFrame([(month, last + 1, load)], DELIVERIES).write.mode("append").parquet(f"{table_path}/deliveries")


def merged_comments(spark: SparkSession, table_path: str) -> DataFrame:
    """Comments of the last delivery of every month; the folders of replaced ones are not read."""
    last = F.max("delivery").over(Window.partitionBy("month"))
    loads = _deliveries(spark, table_path).withColumn("last", last).where("delivery = last").select("load")
    rows = spark.read.parquet(f"{table_path}/rows").join(broadcast_if_small(loads), "load", "left_semi")
    return rows.select("comment_id", "subreddit", "author", "body", "score", "created_utc", "month")
