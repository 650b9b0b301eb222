"""Streaming hashtag counts over a feed of raw tweet messages or of captured text lines.

Every usable delivery counts (redeliveries too); records are the lines of a tweet's text.

- Running counts keep one state row per tag and run in update mode: each batch records only the
  tags it touched in a ledger that merges itself now and then, and the top ten is maintained from
  the previous top ten and the batch's updates, so no batch sorts the whole state.
- Watched-tag counts join the watch list before aggregating, so their state is bounded by
  that list and complete mode is cheap; zeros for unseen tags are filled per snapshot.
- Windowed counts use the event time with a watermark, so old windows leave the state.
- Approximate counts use lossy counting (Manku and Motwani, 2002) over per-batch exact counts:
  the summary never exceeds ``(1/eps) log(eps N)`` rows and every estimate is within ``eps N``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from murmur.functions import text as tx
from murmur.operators import tweets as tw
from murmur.operators.joins import broadcast_if_small
from murmur.streaming import sinks
from murmur.streaming.ledger import Ledger

DEFAULT_TRIGGER = {"processingTime": "2 seconds"}


def stream_records(messages: DataFrame) -> DataFrame:
    """Line records of every usable delivery: ``tweet_id, received_at, created_at, line_no, line``.

    A feed of text lines (column ``value``) gives its lines as they are, in the one column ``line``.
    """
    if messages.columns == ["value"]:
        return messages.select(F.col("value").alias("line"))
    usable = tw.usable_messages(messages)
    return tw.lines(usable, keep=["received_at", "created_at", "lang"])


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str):
    return (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)))


# Running counts of every hashtag -------------------------------------------------------------

TAG_COUNTS = T.StructType([T.StructField("tag", T.StringType()), T.StructField("n", T.LongType())])
TOP = T.StructType([T.StructField("rank", T.IntegerType()), T.StructField("tag", T.StringType()),
                    T.StructField("n", T.LongType()), T.StructField("batch_id", T.LongType())])


def running_counts(messages: DataFrame) -> DataFrame:
    """Streaming ``(tag, n)``: occurrences of every open hashtag since the start."""
    tags = stream_records(messages).select(F.explode(tx.open_hashtags(F.col("line"))).alias("tag"))
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))


def _ledger(out: str) -> Ledger:
    return Ledger(f"{out}/changes", TAG_COUNTS, F.max)


def _merge_top(spark: SparkSession, out: str, batch_id: int, k: int) -> list[tuple[int, str, int, int]]:
    """New top ``k`` from the previous top ``k`` and the batch's updated totals (<= 2k rows).

    Without the top of the batch before, as after a crash while it was replaced, all totals count.
    """
    published = sinks.read_or_none(spark, f"{out}/top", TOP)
    previous = [] if published is None else published.where(F.col("batch_id") >= batch_id - 1).collect()
    updated = _ledger(out).batch(spark, batch_id) if previous else _ledger(out).totals(spark)
    best = {r.tag: r.n for r in previous} | {
        r.tag: r.n for r in updated.orderBy(F.desc("n"), F.asc("tag")).limit(k).collect()}
    ranked = sorted(best.items(), key=lambda tag: (-tag[1], tag[0]))[:k]
    return [(rank, tag, n, batch_id) for rank, (tag, n) in enumerate(ranked, 1)]


def start_running_hashtag_counts(messages: DataFrame, out: str, checkpoint: str,
                                 trigger: dict | None = None, k: int = 10,
                                 echo: Callable[[str], None] | None = print) -> StreamingQuery:
    """Run the running counts; after each batch publish and print the ``k`` largest totals.

    Printed lines hold the tag padded to 40 columns, then its total.

    Outputs under ``out``: ``changes`` (the ledger of updated totals) and ``top`` (current top k).
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _ledger(out).add(batch, batch_id)
        top = _merge_top(spark, out, batch_id, k)
        spark.createDataFrame(top, TOP).write.mode("overwrite").parquet(f"{out}/top")
        if echo is not None:
            echo(f"-------- batch {batch_id} --------")
            for _, tag, n, _ in top:
                echo(f"{tag:<40}{n}")

    return _writer(running_counts(messages), checkpoint, trigger, "update").foreachBatch(handle).start()


def running_totals(spark: SparkSession, out: str) -> DataFrame:
    """Current ``(tag, n)`` totals of a running-count job."""
    return _ledger(out).totals(spark)


def published_top(spark: SparkSession, out: str) -> DataFrame:
    """The last published top-k ``(rank, tag, n)`` of a running-count job."""
    return spark.read.schema(TOP).parquet(f"{out}/top").drop("batch_id")


# Watched tags ---------------------------------------------------------------------------------

def _watch_list(watch_tags: DataFrame) -> list[str]:
    return sorted(r.tag for r in watch_tags.select("tag").distinct().collect())


def tracked_counts(messages: DataFrame, watch_tags: DataFrame) -> DataFrame:
    """Streaming ``(tag, n)`` of lower-cased single-space tokens equal to a watched ``tag``."""
    toks = stream_records(messages).select(
        F.explode(F.transform(tx.space_tokens(F.col("line")), lambda t: F.lower(t))).alias("tag"))
    watched = broadcast_if_small(watch_tags.select("tag").distinct())
    return toks.join(watched, "tag").groupBy("tag").agg(F.count(F.lit(1)).alias("n"))


def _filled(spark: SparkSession, counts: DataFrame | None, watched: list[str]) -> list[tuple[str, int]]:
    """Every watched tag with its count (0 when unseen), by count descending, ties by tag."""
    got = {} if counts is None else {r.tag: r.n for r in counts.collect()}
    rows = [(t, int(got.get(t, 0))) for t in watched]
    return sorted(rows, key=lambda r: (-r[1], r[0]))


def start_tracked_hashtag_counts(messages: DataFrame, watch_tags: DataFrame, out: str, checkpoint: str,
                                 trigger: dict | None = None,
                                 publish: sinks.Publisher | None = None) -> StreamingQuery:
    """Run the watched-tag counts, publishing labels and values after each batch.

    An all-zero snapshot is published before the query starts, since a source with no data
    runs no batch. A failing ``publish`` fails the batch and stops the query.
    """
    spark = messages.sparkSession
    watched = _watch_list(watch_tags)
    publish = publish or sinks.table_feed_publisher(spark, f"{out}/feed")

    def snapshot(rows: list[tuple[str, int]], batch_id: int) -> None:
        spark.createDataFrame(rows, TAG_COUNTS).write.mode("overwrite").parquet(f"{out}/counts")
        publish([t for t, _ in rows], [n for _, n in rows], batch_id)

    if sinks.read_or_none(spark, f"{out}/counts", TAG_COUNTS) is None:
        snapshot(_filled(spark, None, watched), -1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        snapshot(_filled(spark, batch, watched), batch_id)

    return _writer(tracked_counts(messages, watch_tags), checkpoint, trigger, "complete").foreachBatch(handle).start()


def tracked_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The last published ``(tag, n)`` snapshot of the watched-tag job."""
    return spark.read.schema(TAG_COUNTS).parquet(f"{out}/counts")


# Windowed counts by creation time -------------------------------------------------------------

WINDOW_COUNTS = T.StructType([T.StructField("window_start", T.TimestampType()),
                              T.StructField("tag", T.StringType()), T.StructField("n", T.LongType())])


def windowed_counts(messages: DataFrame, window: str = "10 minutes", lateness: str = "7 hours 10 minutes") -> DataFrame:
    """Streaming ``(window_start, tag, n)`` per tumbling window of ``created_at``.

    The watermark trails the latest creation time by ``lateness`` (the 7-hour bound plus one
    window), so a row created up to 7 hours before later-created rows still finds its window.
    """
    rec = stream_records(messages).where(F.col("created_at").isNotNull()).withWatermark("created_at", lateness)
    tags = rec.select("created_at", F.explode(tx.word_hashtags(F.col("line"))).alias("tag"))
    counts = tags.groupBy(F.window("created_at", window).alias("w"), "tag").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("w.start").alias("window_start"), "tag", "n")


def start_windowed_hashtag_counts(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                                  window: str = "10 minutes", lateness: str = "7 hours 10 minutes") -> StreamingQuery:
    """Run the windowed counts in update mode; each batch records its updated window totals."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        Ledger(f"{out}/changes", WINDOW_COUNTS, F.max).add(batch, batch_id)

    return _writer(windowed_counts(messages, window, lateness), checkpoint, trigger, "update") \
        .foreachBatch(handle).start()


def window_totals(spark: SparkSession, out: str) -> DataFrame:
    return Ledger(f"{out}/changes", WINDOW_COUNTS, F.max).totals(spark)


# Approximate heavy hitters ----------------------------------------------------------------------

SUMMARY = T.StructType([T.StructField("tag", T.StringType()), T.StructField("f", T.LongType()),
                        T.StructField("delta", T.LongType())])
META = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("total", T.LongType())])


def _slot(out: str, batch_id: int) -> str:
    return f"{out}/summary/slot={batch_id % 2}"


def _read_slot(spark: SparkSession, out: str, batch_id: int) -> tuple[DataFrame | None, int]:
    """Summary and item total written by ``batch_id``, or an empty start when there is none."""
    meta = sinks.read_or_none(spark, f"{_slot(out, batch_id)}/meta", META)
    if batch_id < 0 or meta is None:
        return None, 0
    row = meta.first()
    if row is None or row.batch_id != batch_id:
        return None, 0
    return spark.read.schema(SUMMARY).parquet(f"{_slot(out, batch_id)}/entries"), int(row.total)


def start_approx_top_hashtags(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                              eps: float = 0.0001) -> StreamingQuery:
    """Lossy-counting summary of open hashtags, kept in two alternating slots.

    Batch ``b`` reads the slot of batch ``b - 1`` and writes the other, so a replayed batch
    finds its input intact. The per-batch counts are exact and distributed; the summary is a
    table joined by tag, never gathered to the driver.
    """
    tags = stream_records(messages).select(F.explode(tx.open_hashtags(F.col("line"))).alias("tag"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = batch.groupBy("tag").agg(F.count(F.lit(1)).alias("c")).persist()
        m = counts.agg(F.coalesce(F.sum("c"), F.lit(0))).first()[0]
        prev, n_prev = _read_slot(spark, out, batch_id - 1)
        n_new = n_prev + int(m)
        inserted_at = int(eps * n_prev)
        if prev is None:
            merged = counts.select("tag", F.col("c").alias("f"), F.lit(inserted_at).cast("bigint").alias("delta"))
        else:
            merged = prev.join(counts, "tag", "full_outer").select(
                "tag", (F.coalesce("f", F.lit(0)) + F.coalesce("c", F.lit(0))).cast("bigint").alias("f"),
                F.coalesce("delta", F.lit(inserted_at)).cast("bigint").alias("delta"))
        kept = merged.where(F.col("f") + F.col("delta") > F.lit(eps * n_new))
        kept.write.mode("overwrite").parquet(f"{_slot(out, batch_id)}/entries")
        spark.createDataFrame([(batch_id, n_new)], META).write.mode("overwrite").parquet(f"{_slot(out, batch_id)}/meta")
        counts.unpersist()

    return _writer(tags, checkpoint, trigger, "append").foreachBatch(handle).start()


def approx_top(spark: SparkSession, out: str, support: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """``(tag, n)`` of every tag whose estimate reaches ``(support - eps) N``; n within eps N."""
    latest = None
    for slot in (0, 1):
        meta = sinks.read_or_none(spark, f"{out}/summary/slot={slot}/meta", META)
        row = None if meta is None else meta.first()
        if row is not None and (latest is None or row.batch_id > latest[0]):
            latest = (row.batch_id, row.total, slot)
    if latest is None:
        return spark.createDataFrame([], TAG_COUNTS)
    _, total, slot = latest
    entries = spark.read.schema(SUMMARY).parquet(f"{out}/summary/slot={slot}/entries")
    return entries.where(F.col("f") >= F.lit((support - eps) * total)).select("tag", F.col("f").alias("n"))
