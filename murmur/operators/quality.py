"""Validation of raw rows: each row is either clean or quarantined with a reason.

Every validator returns ``(clean, quarantine)`` over the same input, so no row is lost or
duplicated: the quarantine keeps the raw values plus the first failed check as ``reason``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.functions.lists import split_categories
from murmur.functions.values import hour_of_day, integer_text, weekday_index


def first_failure(checks: Sequence[tuple[Column, str]]) -> Column:
    """The reason of the first check that fails, or null when all pass (a null test fails)."""
    reason = F.lit(None).cast("string")
    for ok, why in reversed(list(checks)):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(why)).otherwise(reason)
    return reason


def split_by_reason(df: DataFrame, checks: Sequence[tuple[Column, str]],
                    raw_columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    tagged = df.withColumn("reason", first_failure(checks))
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull()).select(*raw_columns, "reason")
    return clean, bad


def write_split(spark: SparkSession, clean: DataFrame, bad: DataFrame, out: str,
                partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite ``out/clean`` and ``out/quarantine``; return the clean table as written."""
    writer = clean.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{out}/clean")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/clean")


def validate_businesses(b: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ids present and unique, stars 1..5 in halves, review counts >= 0, open flag 0 or 1."""
    seen = F.count(F.lit(1)).over(Window.partitionBy("business_id"))
    tagged = b.withColumn("_seen", seen)
    twice = F.col("stars") * 2
    checks = [
        (F.col("business_id").isNotNull(), "null business_id"),
        (F.col("_seen") == 1, "repeated business_id"),
        (F.col("stars").between(1.0, 5.0) & (twice == F.floor(twice)), "stars not 1 to 5 in halves"),
        (F.col("review_count").isNotNull() & (F.col("review_count") >= 0), "bad review_count"),
        (F.col("is_open").isin(0, 1), "is_open not 0 or 1"),
    ]
    clean, bad = split_by_reason(tagged, checks, b.columns)
    clean = clean.select(
        "business_id", "name", "city", "stars", "review_count", "is_open", "categories",
        F.coalesce(split_categories(F.col("categories")), F.array().cast("array<string>"))
        .alias("category_list"))
    return clean, bad


def validate_tips(tips: DataFrame, businesses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keys and date present, likes >= 0; one row per tip id; flags tips of unknown businesses."""
    checks = [
        (F.col("tip_id").isNotNull(), "null tip_id"),
        (F.col("business_id").isNotNull(), "null business_id"),
        (F.col("user_id").isNotNull(), "null user_id"),
        (F.col("tip_date").isNotNull(), "null tip_date"),
        (F.col("likes").isNotNull() & (F.col("likes") >= 0), "likes null or negative"),
    ]
    clean, bad = split_by_reason(tips, checks, tips.columns)
    known = businesses.select("business_id").distinct().withColumn("known_business", F.lit(True))
    clean = (clean.dropDuplicates(["tip_id"])
             .join(known, "business_id", "left")
             .select("tip_id", "business_id", "user_id", "text", "tip_date", "likes",
                     F.coalesce(F.col("known_business"), F.lit(False)).alias("known_business")))
    return clean, bad


def validate_checkins(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Weekday exactly Sun..Sat, hour `H:00`, checkins an integer in text."""
    typed = rows.select("*", weekday_index(F.col("weekday")).alias("weekday_index"),
                        hour_of_day(F.col("hour")).alias("hour_of_day"),
                        integer_text(F.col("checkins")).alias("_count"))
    checks = [
        (F.col("weekday_index").isNotNull(), "bad weekday"),
        (F.col("hour_of_day").isNotNull(), "bad hour"),
        (F.col("_count").isNotNull(), "checkins not an integer"),
    ]
    clean, bad = split_by_reason(typed, checks, rows.columns)
    clean = clean.select("business_id", "weekday", F.col("weekday_index").cast("int"),
                         F.col("hour_of_day").cast("int"), F.col("_count").alias("checkins"))
    return clean, bad


def validate_comments(comments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Id, community and time present; one row per comment id; adds the UTC ``month``."""
    checks = [
        (F.col("comment_id").isNotNull(), "null comment_id"),
        (F.col("subreddit").isNotNull(), "null subreddit"),
        (F.col("created_utc").isNotNull(), "null created_utc"),
    ]
    clean, bad = split_by_reason(comments, checks, comments.columns)
    clean = clean.dropDuplicates(["comment_id"]).withColumn(
        "month", F.trunc(F.to_date("created_utc"), "month"))
    return clean, bad
