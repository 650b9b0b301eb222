"""Trending hashtags: what rose most from one clock hour to the next.

Each batch adds its own counts per creation hour and hashtag to a ledger. Nothing is held in stream
state and no watermark closes an hour, so a tweet counts in its own hour however late it arrives, and
the hours before and after it are ranked anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from murmur.functions import text as tx
from murmur.operators.ranking import top_k_per_group
from murmur.streaming.hashtags import DEFAULT_TRIGGER, stream_records
from murmur.streaming.ledger import Ledger

HOUR_COUNTS = T.StructType([T.StructField("hour_start", T.TimestampType()), T.StructField("tag", T.StringType()),
                            T.StructField("n", T.LongType())])


def hourly_hashtags(messages: DataFrame) -> DataFrame:
    """``(hour_start, tag)`` of every hashtag occurrence with a readable creation time; UTC clock hours."""
    records = stream_records(messages).where("created_at IS NOT NULL")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("created_at") / 3600) * 3600)
    return records.select(hour.alias("hour_start"), F.explode(tx.word_hashtags(F.col("line"))).alias("tag"))


def start_hourly_hashtag_counts(messages: DataFrame, out: str, checkpoint: str,
                                trigger: dict | None = None) -> StreamingQuery:
    """Count hashtags per creation hour; every batch adds its counts to the ledger under ``out``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("hour_start", "tag").agg(F.count(F.lit(1)).alias("n"))
        Ledger(out, HOUR_COUNTS).add(counts, batch_id)

    return (hourly_hashtags(messages).writeStream.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).foreachBatch(handle).start())


def rising(counts: DataFrame, k: int = 10) -> DataFrame:
    """``(hour_start, rank, tag, n, rise)``: per hour the ``k`` hashtags that gained most on the hour before."""
    before = counts.select((F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"), "tag",
                           F.col("n").alias("_before"))
    changes = counts.join(before, ["hour_start", "tag"], "left").withColumn(
        "rise", F.col("n") - F.coalesce("_before", F.lit(0)))
    best = top_k_per_group(changes.where("rise > 0"), ["hour_start"], [F.desc("rise"), F.desc("n"), F.asc("tag")], k)
    return best.select("hour_start", F.col("rank").cast("int").alias("rank"), "tag", "n", "rise")


def trending(spark: SparkSession, out: str, k: int = 10) -> DataFrame:
    """The trending hashtags of every hour, as counted so far."""
    return rising(Ledger(out, HOUR_COUNTS).totals(spark), k)
