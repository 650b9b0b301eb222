"""Idempotent per-batch outputs for ``foreachBatch`` handlers.

A micro-batch can run twice after a failure, with the same batch id. Every write here is keyed
by that id (or overwrites a snapshot), so a replayed batch leaves the outputs as they were.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

Publisher = Callable[[list, list, int], None]


def read_or_none(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


def table_feed_publisher(spark: SparkSession, path: str) -> Publisher:
    """A publisher that replaces a one-row ``(labels, values, updated_batch)`` table."""
    def publish(labels: list, values: list, batch_id: int) -> None:
        value_type = T.DoubleType() if any(isinstance(v, float) for v in values) else T.LongType()
        schema = T.StructType([
            T.StructField("labels", T.ArrayType(T.StringType())),
            T.StructField("values", T.ArrayType(value_type)),
            T.StructField("updated_batch", T.LongType()),
        ])
        spark.createDataFrame([(labels, values, batch_id)], schema).write.mode("overwrite").parquet(path)
    return publish
