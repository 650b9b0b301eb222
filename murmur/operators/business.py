"""Business listing statistics: city summaries, restaurant category figures, profiles.

A restaurant is a listing whose whole category string contains ``restaurant`` ignoring case,
so ``Restaurant Supplies`` counts. Category lists split on ``;`` without trimming, case folding
or de-duplication. Means are rounded to two decimals with exact ties to the even digit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions.lists import is_restaurant, split_categories
from murmur.functions.values import round2
from murmur.operators.quantiles import quantiles

# Category names the per-city statistics leave out, matched exactly.
EXCLUDED_CATEGORIES = ["Restaurants", "Food"]

# Case-insensitive pattern of the category frequencies: anything naming restaurants or food.
RESTAURANT_OR_FOOD = "(?i)restaurant|food"

NUMERIC_COLUMNS = ["stars", "review_count", "latitude", "longitude", "is_open"]


def busiest(df: DataFrame, key: str) -> DataFrame:
    """One-row frame holding the ``key`` value with the most rows (ties by value)."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).count()
    return counts.orderBy(F.desc("count"), F.asc(key)).limit(1).select(key)


def in_city(businesses: DataFrame, city: str | DataFrame) -> DataFrame:
    """Rows of one city, compared exactly; a one-row frame of cities is semi-joined."""
    if isinstance(city, DataFrame):
        return businesses.join(F.broadcast(city), "city", "left_semi")
    return businesses.where(F.col("city") == city)


def restaurants(businesses: DataFrame) -> DataFrame:
    return businesses.where(is_restaurant(F.col("categories")))


def _summary_aggs(rest: Column) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("businesses"),
        round2(F.avg("stars")).alias("avg_stars"),
        round2(F.avg("review_count")).alias("avg_reviews"),
        F.count_if(rest).alias("restaurants"),
        round2(F.avg(F.when(rest, F.col("stars")))).alias("restaurant_avg_stars"),
        round2(F.avg(F.when(rest, F.col("review_count")))).alias("restaurant_avg_reviews"),
    ]


def city_summary(businesses: DataFrame, city: str | DataFrame) -> DataFrame:
    """One row of counts and rounded means for a city and for its restaurants."""
    rest = is_restaurant(F.col("categories"))
    return in_city(businesses, city).agg(*_summary_aggs(rest))


def all_city_summaries(businesses: DataFrame) -> DataFrame:
    """The city summary of every non-null city in one aggregation."""
    rest = is_restaurant(F.col("categories"))
    return businesses.where(F.col("city").isNotNull()).groupBy("city").agg(*_summary_aggs(rest))


def summary_report_lines(summary: DataFrame) -> DataFrame:
    """The six figures of a summary as labelled ``line`` rows."""
    labels = [("numOfBus", "businesses"), ("avgStars", "avg_stars"),
              ("numOfRestaurants", "restaurants"), ("avgStarsRestaurants", "restaurant_avg_stars"),
              ("avgNumOfReviews", "avg_reviews"), ("avgNumOfReviewsRestaurants", "restaurant_avg_reviews")]
    lines = F.array(*[F.concat(F.lit(f"{label}: "), F.coalesce(F.col(c).cast("string"), F.lit("null")))
                      for label, c in labels])
    return summary.select(F.explode(lines).alias("line"))


def restaurant_categories(businesses: DataFrame) -> DataFrame:
    """``(city, category, stars, review_count)``: one row per category element of a restaurant."""
    rest = restaurants(businesses)
    return rest.select("city", F.explode(split_categories(F.col("categories"))).alias("category"),
                       "stars", "review_count")


def category_stats(businesses: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per category (and ``by``): businesses, summed reviews and rounded mean stars.

    ``Restaurants`` and ``Food`` elements are dropped; a name listed twice counts twice.
    """
    elems = restaurant_categories(businesses).where(~F.col("category").isin(EXCLUDED_CATEGORIES))
    return (elems.groupBy(*by, "category")
            .agg(F.count(F.lit(1)).alias("businesses"),
                 F.sum("review_count").alias("reviews"),
                 round2(F.avg("stars")).alias("avg_stars")))


def category_counts(businesses: DataFrame) -> DataFrame:
    """``(category, n)`` among restaurants, less every element naming restaurants or food."""
    elems = restaurant_categories(businesses).where(~F.col("category").rlike(RESTAURANT_OR_FOOD))
    return elems.groupBy("category").agg(F.count(F.lit(1)).alias("n"))


def review_totals(businesses: DataFrame) -> DataFrame:
    """One row: number of restaurants and the sum of their review counts (0 when none)."""
    return restaurants(businesses).agg(
        F.count(F.lit(1)).alias("restaurants"),
        F.coalesce(F.sum("review_count"), F.lit(0)).cast("bigint").alias("reviews"))


def ranked_categories(stats: DataFrame) -> DataFrame:
    """Stats with ``rank`` by businesses and ``review_rank`` by reviews, ties by name.

    The windows are global, so this is meant for the categories of one city, a set bounded
    by the category vocabulary, not for the per-city matrix.
    """
    by_count = Window.orderBy(F.desc("businesses"), F.asc("category"))
    by_reviews = Window.orderBy(F.desc("reviews"), F.asc("category"))
    return (stats.withColumn("rank", F.row_number().over(by_count))
            .withColumn("review_rank", F.row_number().over(by_reviews)))


def top_categories(stats: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` categories by businesses, with their position by reviews."""
    ranked = ranked_categories(stats)
    return ranked.where(F.col("rank") <= k).select(
        "rank", "category", "businesses", "reviews", "review_rank")


def category_report_lines(stats: DataFrame) -> DataFrame:
    """``(line_no, line)``: `name:businesses` lines by count, then `name:reviews:stars` lines.

    Lines are numbered from 1 across both blocks; stars are printed with two decimals.
    """
    ranked = ranked_categories(stats).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy()))
    first = ranked.select(F.col("rank").cast("int").alias("line_no"),
                          F.format_string("%s:%d", "category", "businesses").alias("line"))
    second = ranked.select((F.col("_n") + F.col("review_rank")).cast("int").alias("line_no"),
                           F.format_string("%s:%d:%.2f", "category", "reviews", "avg_stars").alias("line"))
    return first.unionByName(second)


def category_members(businesses: DataFrame, category: str | DataFrame,
                     city: str | None = None) -> DataFrame:
    """Listings having exactly this category among their elements (case and spaces matter)."""
    rows = businesses if city is None else businesses.where(F.col("city") == city)
    if isinstance(category, DataFrame):
        elems = rows.select("*", F.explode(split_categories(F.col("categories"))).alias("_cat"))
        hit = elems.join(F.broadcast(category.withColumnRenamed("category", "_cat")), "_cat", "left_semi")
        rows = hit.drop("_cat").dropDuplicates(["business_id"])
    else:
        rows = rows.where(F.array_contains(split_categories(F.col("categories")), category))
    return rows.select("business_id", "name", "city", "stars", "review_count")


def lookup_rows(df: DataFrame, key: str, ids: Sequence[str] | DataFrame) -> DataFrame:
    """Rows whose ``key`` is one of ``ids``; a list is pushed into the scan, a frame semi-joined."""
    if isinstance(ids, DataFrame):
        return df.join(ids.select(F.col(ids.columns[0]).alias(key)), key, "left_semi")
    return df.where(F.col(key).isin(list(ids)))


def _numeric_long(businesses: DataFrame, columns: Sequence[str]) -> DataFrame:
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in columns]))
    return businesses.select(stacked.alias("_s")).select("_s.*").where(F.col("value").isNotNull())


def describe_numeric(businesses: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column."""
    long = _numeric_long(businesses, columns)
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    return stats.join(quantiles(long, "column_name", "value", [0.25, 0.5, 0.75]), "column_name").select(
        "column_name", "n", "mean", "std", "min",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), "max")


# Probabilities of the approximate quantile report: the deciles, then the two outer quartiles.
QUANTILE_PROBABILITIES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.25, 0.75]


def approx_quantiles(businesses: DataFrame, columns: Sequence[str] = ("stars", "review_count"),
                     probabilities: Sequence[float] = QUANTILE_PROBABILITIES,
                     accuracy: int = 10000) -> DataFrame:
    """``(column_name, p, value)`` from a mergeable quantile sketch; rank error 1/accuracy."""
    long = _numeric_long(businesses, columns)
    ps = F.array(*[F.lit(p) for p in probabilities])
    sketch = long.groupBy("column_name").agg(
        F.percentile_approx("value", ps, accuracy).alias("_v"))
    pairs = F.arrays_zip(ps.alias("p"), F.col("_v").alias("value"))
    return sketch.select("column_name", F.explode(pairs).alias("_z")).select(
        "column_name", F.col("_z.p").alias("p"), F.col("_z.value").alias("value"))


def column_profile(df: DataFrame) -> DataFrame:
    """``(position, column_name, data_type, non_null)`` for every column, in table order."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"_{i}") for i, c in enumerate(df.columns)])
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(field.name).alias("column_name"),
                 F.lit(field.dataType.simpleString().lower()).alias("data_type"),
                 F.col(f"_{i}").cast("bigint").alias("non_null"))
        for i, field in enumerate(df.schema.fields)])
    return counts.select(F.explode(entries).alias("_e")).select("_e.*")


def value_counts_profile(df: DataFrame) -> DataFrame:
    """``(column_name, row_count, non_null, distinct_values)`` for every column; the counts are exact."""
    counts = df.agg(F.count(F.lit(1)).alias("rows"), *[
        count(F.col(f"`{name}`")).alias(f"{kind}{i}")
        for i, name in enumerate(df.columns) for kind, count in (("filled", F.count), ("distinct", F.count_distinct))])
    entries = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col("rows").alias("row_count"), F.col(f"filled{i}").alias("non_null"),
                 F.col(f"distinct{i}").alias("distinct_values")) for i, name in enumerate(df.columns)])
    return counts.select(F.explode(entries).alias("e")).select("e.*")
