"""Check-in totals, the generic key/value reducer, tip ingestion and per-category tip bigrams.

Check-in rows count when ``checkins`` is an integer in text and ``weekday`` is exactly one of
``Sun`` .. ``Sat``. Joins with the listing happen after the check-ins (or tips) are reduced per
business, so a hot business becomes a handful of rows before any shuffle to the listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.functions import text as tx
from murmur.functions.lists import split_categories
from murmur.functions.values import WEEKDAYS, hour_of_day, integer_text, weekday_index
from murmur.operators import counting, quality
from murmur.session import fresh_dir
from murmur.sources.files import sorted_text_sink
from murmur.sources.tables import read_table


def counted_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(business_id, weekday, weekday_index, value)`` of rows passing both guards."""
    rows = read_table(spark, data_dir, "checkin_hours")
    typed = rows.select("business_id", "weekday", weekday_index(F.col("weekday")).alias("weekday_index"),
                        integer_text(F.col("checkins")).alias("value"))
    return typed.where(F.col("weekday_index").isNotNull() & F.col("value").isNotNull())


def checkins_by_weekday(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Total check-ins per business and weekday; writes `id,weekday,total` lines Sunday first."""
    totals = (counted_checkins(spark, data_dir)
              .groupBy("business_id", "weekday", "weekday_index")
              .agg(F.sum("value").alias("checkins")))
    totals = totals.select("business_id", "weekday", F.col("weekday_index").cast("int"), "checkins")
    line = F.concat_ws(",", "business_id", "weekday", "checkins")
    sorted_text_sink(totals, output or fresh_dir(spark, "checkins_by_weekday"), line,
                     ["business_id", "weekday_index"])
    return totals


def checkin_totals_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generic key/value reducer on check-ins: sum of integer values per business."""
    pairs = read_table(spark, data_dir, "checkin_hours").select(
        F.col("business_id").alias("key"), F.col("checkins").alias("value"))
    sums = counting.sum_by_key(pairs)
    return sums.select(F.col("key").alias("business_id"), "total", "n_values")


def _business_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(business_id, categories)``: each listed name once per business; null lists dropped."""
    b = read_table(spark, data_dir, "businesses").where(F.col("categories").isNotNull())
    return b.select("business_id", F.array_distinct(split_categories(F.col("categories"))).alias("cats"))


def checkins_by_category_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total check-ins per business category and weekday."""
    per_business = (counted_checkins(spark, data_dir)
                    .groupBy("business_id", "weekday_index")
                    .agg(F.sum("value").alias("value")))
    joined = per_business.join(_business_categories(spark, data_dir), "business_id")
    per_cat = (joined.select(F.explode("cats").alias("category"), "weekday_index", "value")
               .groupBy("category", "weekday_index").agg(F.sum("value").alias("checkins")))
    names = F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("weekday_index") + 1)
    return per_cat.select("category", names.alias("weekday"),
                          F.col("weekday_index").cast("int"), "checkins")


def checkins_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total check-ins per business and hour of day, whatever the weekday field holds."""
    typed = read_table(spark, data_dir, "checkin_hours").select(
        "business_id", hour_of_day(F.col("hour")).alias("hour_of_day"), integer_text(F.col("checkins")).alias("value"))
    return (typed.where("hour_of_day IS NOT NULL AND value IS NOT NULL")
            .groupBy("business_id", "hour_of_day").agg(F.sum("value").alias("checkins")))


def business_scorecard(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every listing with its tips and check-ins, written as one table that a rerun replaces.

    Tips and check-ins are reduced per business before they meet the listing.
    """
    tips = (read_table(spark, data_dir, "tips").select("tip_id", "business_id", "likes", "tip_date").dropDuplicates(["tip_id"])
            .groupBy("business_id").agg(F.count(F.lit(1)).alias("tips"), F.sum("likes").alias("likes"),
                                        F.max("tip_date").alias("last_tip")))
    days = counted_checkins(spark, data_dir).groupBy("business_id", "weekday", "weekday_index").agg(F.sum("value").alias("value"))
    checkins = days.groupBy("business_id").agg(
        F.sum("value").alias("checkins"),
        F.max_by("weekday", F.struct("value", -F.col("weekday_index"))).alias("busiest_weekday"))
    card = (read_table(spark, data_dir, "businesses").join(tips, "business_id", "left").join(checkins, "business_id", "left")
            .select("business_id", "name", "city", "stars", "review_count",
                    *[F.coalesce(c, F.lit(0)).alias(c) for c in ("tips", "likes")], "last_tip",
                    F.coalesce("checkins", F.lit(0)).alias("checkins"), "busiest_weekday"))
    path = output or fresh_dir(spark, "business_scorecard")
    card.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def checkin_ingest(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed check-in table; rows with a bad weekday, hour or count are quarantined."""
    clean, bad = quality.validate_checkins(read_table(spark, data_dir, "checkin_hours"))
    return quality.write_split(spark, clean, bad, output or fresh_dir(spark, "checkin_ingest"))


def tip_ingest(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Checked, de-duplicated tips flagged by whether their business is listed."""
    clean, bad = quality.validate_tips(read_table(spark, data_dir, "tips"),
                                       read_table(spark, data_dir, "businesses"))
    return quality.write_split(spark, clean, bad, output or fresh_dir(spark, "tip_ingest"))


def top_bigrams_per_category(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent tip bigrams of every business category, ties by gram."""
    tips = read_table(spark, data_dir, "tips").select("business_id", "text")
    toks = tips.select("business_id", tx.ascii_tokens(F.col("text")).alias("_tok"))
    grams = toks.select("business_id", F.explode(tx.ngrams(F.col("_tok"), 2)).alias("gram"))
    per_business = grams.groupBy("business_id", "gram").agg(F.count(F.lit(1)).alias("n"))
    joined = per_business.join(_business_categories(spark, data_dir), "business_id")
    per_cat = (joined.select(F.explode("cats").alias("category"), "gram", "n")
               .groupBy("category", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("category").orderBy(F.desc("n"), F.asc("gram"))
    ranked = per_cat.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("category", F.col("rank").cast("int"), "gram", "n")


_DUCK_INT = r"CASE WHEN regexp_full_match(checkins, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(checkins) AS BIGINT) END"
_DUCK_DAY = "(list_position(['Sun','Mon','Tue','Wed','Thu','Fri','Sat'], weekday) - 1)"

# Reference SQL (DuckDB) over views named after the tables.
CHECKINS_BY_WEEKDAY_SQL = f"""
WITH c AS (SELECT business_id, weekday, {_DUCK_INT} AS v FROM checkin_hours
           WHERE weekday IN ('Sun','Mon','Tue','Wed','Thu','Fri','Sat'))
SELECT business_id, weekday, {_DUCK_DAY}::INT AS weekday_index, sum(v)::BIGINT AS checkins
FROM c WHERE v IS NOT NULL GROUP BY business_id, weekday
"""

CHECKIN_TOTALS_BY_BUSINESS_SQL = f"""
WITH c AS (SELECT business_id, {_DUCK_INT} AS v FROM checkin_hours)
SELECT business_id, sum(v)::BIGINT AS total, count(v)::BIGINT AS n_values
FROM c WHERE v IS NOT NULL GROUP BY business_id
"""

CHECKINS_BY_CATEGORY_WEEKDAY_SQL = f"""
WITH c AS (SELECT business_id, weekday, {_DUCK_INT} AS v FROM checkin_hours
           WHERE weekday IN ('Sun','Mon','Tue','Wed','Thu','Fri','Sat')),
b AS (SELECT business_id, unnest(list_distinct(string_split(categories, ';'))) AS category
      FROM businesses WHERE categories IS NOT NULL)
SELECT category, weekday, {_DUCK_DAY}::INT AS weekday_index, sum(v)::BIGINT AS checkins
FROM c JOIN b USING (business_id) WHERE v IS NOT NULL GROUP BY category, weekday
"""

CHECKIN_INGEST_SQL = f"""
SELECT business_id, weekday, {_DUCK_DAY}::INT AS weekday_index,
       split_part(hour, ':', 1)::INT AS hour_of_day, {_DUCK_INT} AS checkins
FROM checkin_hours
WHERE weekday IN ('Sun','Mon','Tue','Wed','Thu','Fri','Sat')
  AND regexp_full_match(hour, '([01]?[0-9]|2[0-3]):00') AND {_DUCK_INT} IS NOT NULL
"""

TIP_INGEST_SQL = """
WITH v AS (SELECT DISTINCT * FROM tips
           WHERE tip_id IS NOT NULL AND business_id IS NOT NULL AND user_id IS NOT NULL
             AND tip_date IS NOT NULL AND likes >= 0)
SELECT tip_id, business_id, user_id, text, tip_date, likes,
       business_id IN (SELECT business_id FROM businesses) AS known_business FROM v
"""


def _top_bigrams_sql() -> str:
    from murmur.plans.text_jobs import _DUCK_STRICT_WORDS
    return f"""
WITH t AS (SELECT business_id, {_DUCK_STRICT_WORDS} AS w FROM tips),
g AS (SELECT business_id, unnest(list_transform(range(1, len(w)), lambda i: array_to_string(w[i:i + 1], ' '))) AS gram
      FROM t),
b AS (SELECT business_id, unnest(list_distinct(string_split(categories, ';'))) AS category
      FROM businesses WHERE categories IS NOT NULL),
c AS (SELECT category, gram, count(*)::BIGINT AS n FROM g JOIN b USING (business_id) GROUP BY category, gram),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY n DESC, gram) AS rank FROM c)
SELECT category, rank::INT AS rank, gram, n FROM r WHERE rank <= 10
"""


TOP_BIGRAMS_PER_CATEGORY_SQL = _top_bigrams_sql()

CHECKINS_BY_HOUR_SQL = f"""
WITH c AS (SELECT business_id, {_DUCK_INT} AS v, string_split(hour, ':')[1] AS h FROM checkin_hours
           WHERE regexp_full_match(hour, '([01]?[0-9]|2[0-3]):00'))
SELECT business_id, h::INT AS hour_of_day, sum(v)::BIGINT AS checkins FROM c WHERE v IS NOT NULL GROUP BY ALL
"""

BUSINESS_SCORECARD_SQL = f"""
WITH d AS (SELECT DISTINCT tip_id, business_id, likes, tip_date FROM tips),
t AS (SELECT business_id, count(*) AS tips, sum(likes) AS likes, max(tip_date) AS last_tip FROM d GROUP BY business_id),
c AS ({CHECKINS_BY_WEEKDAY_SQL}),
w AS (SELECT business_id, sum(checkins) AS checkins, first(weekday ORDER BY checkins DESC, weekday_index) AS busiest_weekday
      FROM c GROUP BY business_id)
SELECT business_id, name, city, stars, review_count, coalesce(tips, 0)::BIGINT AS tips, coalesce(likes, 0)::BIGINT AS likes,
       last_tip, coalesce(checkins, 0)::BIGINT AS checkins, busiest_weekday
FROM businesses LEFT JOIN t USING (business_id) LEFT JOIN w USING (business_id)
"""
