"""Streaming sentiment per tracked topic.

A record's hashtags (tweet tokeniser, lower-cased) are matched against the topic table; every
match adds one to its topic and carries the record's sentiment score. Records without a tracked tag
are dropped before scoring. The state holds one row per topic, so complete mode and
a full snapshot after each batch stay cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from murmur.functions import text as tx
from murmur.operators import sentiment
from murmur.streaming import sinks
from murmur.streaming.hashtags import _writer, stream_records

TOPIC_TOTALS = T.StructType([T.StructField("topic", T.StringType()), T.StructField("score_sum", T.DoubleType()),
                             T.StructField("n", T.LongType()), T.StructField("score", T.DoubleType())])


def topic_totals(messages: DataFrame, topic_tags: DataFrame, lexicon: sentiment.Lexicon) -> DataFrame:
    """Streaming ``(topic, score_sum, n)`` over all records so far."""
    rec = stream_records(messages).select(tx.tweet_tokens(F.col("line")).alias("tokens"))
    hits = sentiment.topic_matches(rec, F.col("tokens"), topic_tags, keep=["tokens"])
    scored = sentiment.with_sentiment(hits, F.col("tokens"), lexicon)
    return scored.groupBy("topic").agg(F.sum("score").alias("score_sum"), F.count(F.lit(1)).alias("n"))


def _snapshot(state: DataFrame | None, topics: list[str]) -> list[tuple[str, float, int, float]]:
    got = {} if state is None else {r.topic: (float(r.score_sum), int(r.n)) for r in state.collect()}
    rows = []
    for t in topics:
        s, n = got.get(t, (0.0, 0))
        rows.append((t, s, n, s / n if n else 0.0))
    return rows


def start_topic_sentiment(messages: DataFrame, topic_tags: DataFrame, lexicon: sentiment.Lexicon,
                          out: str, checkpoint: str, trigger: dict | None = None,
                          publish: sinks.Publisher | None = None) -> StreamingQuery:
    """Run the topic totals; publish topic labels and mean scores after each batch.

    An all-zero snapshot is published before the first batch; unseen topics score 0.0.
    """
    spark = messages.sparkSession
    topics = sorted({r.topic for r in topic_tags.select("topic").distinct().collect()})
    publish = publish or sinks.table_feed_publisher(spark, f"{out}/feed")

    def write(rows: list, batch_id: int) -> None:
        spark.createDataFrame(rows, TOPIC_TOTALS).write.mode("overwrite").parquet(f"{out}/totals")
        publish([r[0] for r in rows], [r[3] for r in rows], batch_id)

    if sinks.read_or_none(spark, f"{out}/totals", TOPIC_TOTALS) is None:
        write(_snapshot(None, topics), -1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write(_snapshot(batch, topics), batch_id)

    return _writer(topic_totals(messages, topic_tags, lexicon), checkpoint, trigger, "complete") \
        .foreachBatch(handle).start()


def topic_snapshot(spark, out: str) -> DataFrame:
    """The last published ``(topic, score_sum, n, score)`` snapshot."""
    return spark.read.schema(TOPIC_TOTALS).parquet(f"{out}/totals")
