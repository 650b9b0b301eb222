"""A log of per-batch counts that stays small, for ``foreachBatch`` handlers.

Batches write their rows to ``every`` slots in turn. When the last slot is full, all slots and the
sums so far are merged into one of two alternating bases, so that the log never holds more than two
bases and ``every`` batches, however long the stream runs. A batch that runs again after a crash
overwrites its own slot and merges the same rows again; nothing it needs has been replaced by then.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.streaming.sinks import read_or_none


@dataclass(frozen=True)
class Ledger:
    """Counts ``n`` by the other columns of ``schema``, kept under ``path``.

    ``merge`` combines the counts of a key: ``F.sum`` where batches hold additions, ``F.max`` where
    they hold running totals.
    """

    path: str
    schema: T.StructType
    merge: Callable[[str], Column] = F.sum
    every: int = 16

    def _read(self, spark: SparkSession, folder: str) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("upto", T.LongType())])
        found = read_or_none(spark, f"{self.path}/{folder}", schema)
        return spark.createDataFrame([], schema) if found is None else found

    def _merged(self, rows: DataFrame) -> DataFrame:
        keys = [name for name in self.schema.names if name != "n"]
        return rows.groupBy(*keys).agg(self.merge("n").alias("n")).select(*self.schema.names)

    def _write(self, rows: DataFrame, folder: str, upto: int) -> None:
        (rows.select(*self.schema.names, F.lit(upto).cast("bigint").alias("upto"))
         .write.mode("overwrite").parquet(f"{self.path}/{folder}"))

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Record the rows of one batch; batch ids count up from 0 without gaps."""
        cycle, slot = divmod(batch_id, self.every)
        self._write(batch, f"batches/{slot}", batch_id)
        if slot == self.every - 1:
            spark = batch.sparkSession
            new = self._read(spark, "batches/*").where(F.col("upto") >= cycle * self.every)
            self._write(self._merged(self._read(spark, f"base/{(cycle - 1) % 2}").unionByName(new)),
                        f"base/{cycle % 2}", batch_id)

    def batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that the latest batch recorded."""
        return self._read(spark, f"batches/{batch_id % self.every}").drop("upto")

    def totals(self, spark: SparkSession) -> DataFrame:
        """The merged counts of all batches so far."""
        base = self._read(spark, "base/*")
        merged = base.agg(F.coalesce(F.max("upto"), F.lit(-1))).first()[0]
        rows = base.where(F.col("upto") == merged).unionByName(self._read(spark, "batches/*").where(F.col("upto") > merged))
        return self._merged(rows)
