"""Exact duplicates by a tree merge of digest runs.

Every scan partition is a run of text digests. In each round, groups of ``fan_in`` runs merge into
one sorted run that holds each digest once, with the row that stays and the number of copies, until
one run is left. Copies meet early, so a text that fills a third of the table is one row per run
before it crosses the network. A second hash travels with every digest; if two texts share a
digest and differ in that hash, the job fails rather than drop a text.

Defined cases: a null text equals an empty one; a null id is smaller than any other; of rows that
repeat both id and text, one stays; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.session import fresh_dir


def text_digest(text_col: str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")), 256)


def _verified(low: Column, high: Column) -> Column:
    return F.when(low == high, low).otherwise(F.raise_error(F.lit("two texts share one SHA-256 digest")))


def merge_runs(runs: DataFrame, runs_left: int, fan_in: int = 8) -> DataFrame:
    """Merge ``(run, digest, check, keep, size)`` down to one run: each digest once."""
    while True:
        runs_left = -(-runs_left // fan_in)
        runs = (runs.groupBy(F.floor(F.col("run") / fan_in).alias("run"), "digest")
                .agg(F.min("check").alias("low"), F.max("check").alias("high"),
                     F.max("keep").alias("keep"), F.sum("size").alias("size"))
                .select("run", "digest", _verified(F.col("low"), F.col("high")).alias("check"), "keep", "size")
                .sortWithinPartitions("run", "digest"))
        if runs_left <= 1:
            return runs.drop("run")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     fan_in: int = 8) -> DataFrame:
    """One row per document: ``id_col, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the largest id stays.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    path = fresh_dir(spark, "digests")
    (docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"),
                 F.xxhash64(text).alias("check"), F.spark_partition_id().alias("run"),
                 F.monotonically_increasing_id().alias("row"))
     .write.parquet(path))
    rows = spark.read.parquet(path)
    last_run = rows.agg(F.max("run")).first()[0] or 0
    runs = rows.select("run", "digest", "check", F.struct("id", "row").alias("keep"), F.lit(1).alias("size"))
    merged = merge_runs(runs, last_run + 1, fan_in)
    return rows.select("id", "row", "digest").join(merged, "digest").select(
        F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("row") == F.col("keep.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, all columns unchanged."""
    def key(id_value: Column, sha: Column) -> Column:
        return F.concat(F.coalesce(F.concat(F.lit("="), id_value.cast("string")), F.lit("-")), F.lit(" "), sha)

    stay = exact_duplicates(docs, id_col, text_col).where("kept").select(
        key(F.col(id_col), F.col("text_sha256")).alias("_row_key"))
    kept = docs.withColumn("_row_key", key(F.col(id_col), text_digest(text_col))).join(stay, "_row_key", "left_semi")
    repeats = Window.partitionBy("_row_key").orderBy(F.lit(1))  # rows that repeat both id and text
    return kept.withColumn("_nth", F.row_number().over(repeats)).where("_nth = 1").drop("_nth", "_row_key")
