"""Declared schemas of the raw tables and the readers that apply them.

Every job reads through ``read_table`` so that the schema is fixed by the code, never inferred,
and Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BUSINESSES = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("neighborhood", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.IntegerType()),
    T.StructField("categories", T.StringType()),
])

REVIEWERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("yelping_since", T.TimestampType()),
    T.StructField("friends", T.StringType()),
    T.StructField("fans", T.LongType()),
    T.StructField("average_stars", T.DoubleType()),
    T.StructField("updated_at", T.TimestampType()),
])

PARTNER_PROFILES = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("friends", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

TIPS = T.StructType([
    T.StructField("tip_id", T.LongType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("tip_date", T.TimestampType()),
    T.StructField("likes", T.LongType()),
])

CHECKIN_HOURS = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("weekday", T.StringType()),
    T.StructField("hour", T.StringType()),
    T.StructField("checkins", T.StringType()),
])

TWEET_MESSAGES = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

COMMENTS = T.StructType([
    T.StructField("comment_id", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("created_utc", T.TimestampType()),
])

SENTIMENT_LEXICON = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("valence", T.DoubleType()),
    T.StructField("kind", T.StringType()),
])

TOPIC_TAGS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("tag", T.StringType()),
])

WATCH_TAGS = T.StructType([
    T.StructField("tag", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "businesses": BUSINESSES,
    "reviewers": REVIEWERS,
    "partner_profiles": PARTNER_PROFILES,
    "tips": TIPS,
    "checkin_hours": CHECKIN_HOURS,
    "tweet_messages": TWEET_MESSAGES,
    "comments": COMMENTS,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "topic_tags": TOPIC_TAGS,
    "watch_tags": WATCH_TAGS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Tables whose rows carry long texts that the jobs tokenise.
TEXT_TABLES = {"tips", "comments", "tweet_messages"}


# A text table of at least so many splits is never shuffled for the sake of idle cores.
ENOUGH_SPLITS = 32


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a small scan over the session's cores when it yields fewer partitions.

    A table stored as one file with one row group is read by a single task, which leaves
    the CPU-heavy tokenisers on one core. A table of ``ENOUGH_SPLITS`` splits passes through
    unchanged, however many cores there are. Filters and column pruning
    still reach the scan below the repartition.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < min(cores, ENOUGH_SPLITS) else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``data_dir`` with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return spread(df) if name in TEXT_TABLES else df
