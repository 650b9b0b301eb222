"""Batch jobs over the business listing.

Jobs with a ``city`` parameter compare it exactly; when it is omitted they use the city with
the most listings (ties by name), chosen by Spark from the data itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.lists import split_categories
from murmur.operators import business as bz
from murmur.operators import counting
from murmur.operators import quality
from murmur.operators.nearby import EARTH_RADIUS_KM, nearest_sharing_label
from murmur.session import fresh_dir
from murmur.sources.files import single_text_file_sink, sorted_text_sink
from murmur.sources.tables import read_table


def _businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "businesses")


def _city(businesses: DataFrame, city: str | None) -> str | DataFrame:
    return bz.busiest(businesses, "city") if city is None else city


def city_summary(spark: SparkSession, data_dir: str, city: str | None = None,
                 echo: Callable[[str], None] | None = print) -> DataFrame:
    """One-row summary of a city's businesses and restaurants; prints the labelled figures."""
    b = _businesses(spark, data_dir)
    summary = bz.city_summary(b, _city(b, city))
    if echo is not None:
        for row in bz.summary_report_lines(summary).collect():
            echo(row.line)
    return summary


def all_city_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city summary of every city in one pass."""
    return bz.all_city_summaries(_businesses(spark, data_dir))


def _city_stats(spark: SparkSession, data_dir: str, city: str | None) -> DataFrame:
    b = _businesses(spark, data_dir)
    return bz.category_stats(bz.in_city(b, _city(b, city)))


def city_category_stats(spark: SparkSession, data_dir: str, city: str | None = None,
                        output: str | None = None) -> DataFrame:
    """Per restaurant category of a city: businesses, reviews, mean stars.

    Also writes the two ranked reports as one text file and the top-10 chart data, under
    ``output``.
    """
    stats = _city_stats(spark, data_dir, city)
    out = output or fresh_dir(spark, "city_category_stats")
    single_text_file_sink(bz.category_report_lines(stats), f"{out}/report", "line", "line_no")
    bz.top_categories(stats).write.mode("overwrite").json(f"{out}/chart")
    return stats


def city_report_lines(spark: SparkSession, data_dir: str, city: str | None = None,
                      output: str | None = None) -> DataFrame:
    """The numbered report lines of a city's category statistics, also written as one file."""
    lines = bz.category_report_lines(_city_stats(spark, data_dir, city))
    single_text_file_sink(lines, output or fresh_dir(spark, "city_report_lines"), "line", "line_no")
    return lines


def top_categories(spark: SparkSession, data_dir: str, city: str | None = None, k: int = 10) -> DataFrame:
    """Chart data: the ten categories with most businesses and their rank by reviews."""
    return bz.top_categories(_city_stats(spark, data_dir, city), k)


def city_category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurant category statistics of every city in one aggregation."""
    b = _businesses(spark, data_dir).where(F.col("city").isNotNull())
    return bz.category_stats(b, by=["city"])


def restaurant_category_counts(spark: SparkSession, data_dir: str, city: str | None = None) -> DataFrame:
    """Category frequencies among a city's restaurants, less restaurant and food names."""
    b = _businesses(spark, data_dir)
    return bz.category_counts(bz.in_city(b, _city(b, city)))


def restaurant_review_totals(spark: SparkSession, data_dir: str, city: str | None = None) -> DataFrame:
    """Number of a city's restaurants and the sum of their review counts."""
    b = _businesses(spark, data_dir)
    return bz.review_totals(bz.in_city(b, _city(b, city)))


def category_members(spark: SparkSession, data_dir: str, category: str | None = None,
                     city: str | None = None) -> DataFrame:
    """Businesses listing exactly ``category``; by default the most listed category."""
    b = _businesses(spark, data_dir)
    if category is None:
        elems = b.select(F.explode(split_categories(F.col("categories"))).alias("category"))
        return bz.category_members(b, bz.busiest(elems, "category"), city)
    return bz.category_members(b, category, city)


def business_lookup(spark: SparkSession, data_dir: str, ids: Sequence[str] | None = None) -> DataFrame:
    """Listing rows for a set of ids; by default every business that has a tip."""
    b = _businesses(spark, data_dir).select(
        "business_id", "name", "city", "stars", "review_count", "categories")
    wanted = ids if ids is not None else read_table(spark, data_dir, "tips").select("business_id")
    return bz.lookup_rows(b, "business_id", wanted)


def business_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of each numeric column."""
    return bz.describe_numeric(_businesses(spark, data_dir))


def business_numeric_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based deciles and quartiles of stars and review counts."""
    return bz.approx_quantiles(_businesses(spark, data_dir))


def business_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-null count of every business column."""
    return bz.column_profile(_businesses(spark, data_dir))


def category_inverted_index(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Lower-cased category to sorted business ids; writes `category<TAB>id, id, ...` lines."""
    index = counting.inverted_index(_businesses(spark, data_dir))
    line = F.concat_ws("\t", F.col("category"), F.array_join("ids", ", "))
    sorted_text_sink(index, output or fresh_dir(spark, "category_inverted_index"), line, ["category"])
    return index


def nearest_competitors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` nearest open restaurants that share a category with each open restaurant, in any city."""
    listing = bz.restaurants(_businesses(spark, data_dir)).where("is_open = 1")
    kinds = F.array_except(split_categories(F.col("categories")), F.array(*map(F.lit, ["", *bz.EXCLUDED_CATEGORIES])))
    places = listing.select(F.col("business_id").alias("id"), F.col("latitude").alias("lat"),
                            F.col("longitude").alias("lon"), kinds.alias("labels"))
    stars = listing.select(F.col("business_id").alias("other"), F.col("stars").alias("competitor_stars"))
    return nearest_sharing_label(places, k).join(stars.hint("merge"), "other").select(
        F.col("id").alias("business_id"), "rank", F.col("other").alias("competitor_id"), "distance_km",
        "competitor_stars")


def business_ingest(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Validate raw listings; write the clean table and a quarantine table with reasons."""
    out = output or fresh_dir(spark, "business_ingest")
    clean, bad = quality.validate_businesses(_businesses(spark, data_dir))
    return quality.write_split(spark, clean, bad, out)


# Reference SQL (DuckDB) over views named after the tables. ``busiest`` picks the default city.
_BUSIEST_CITY = ("(SELECT city FROM businesses WHERE city IS NOT NULL GROUP BY city "
                 "ORDER BY count(*) DESC, city LIMIT 1)")
_IS_RESTAURANT = "coalesce(contains(lower(categories), 'restaurant'), false)"


def _r2(x: str) -> str:
    return f"round_even(({x}) * 100, 0) / 100"


CITY_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS businesses, {_r2('avg(stars)')} AS avg_stars,
       {_r2('avg(review_count)')} AS avg_reviews,
       count(*) FILTER (WHERE {_IS_RESTAURANT})::BIGINT AS restaurants,
       {_r2(f'avg(stars) FILTER (WHERE {_IS_RESTAURANT})')} AS restaurant_avg_stars,
       {_r2(f'avg(review_count) FILTER (WHERE {_IS_RESTAURANT})')} AS restaurant_avg_reviews
FROM businesses WHERE city = {_BUSIEST_CITY}
"""

ALL_CITY_SUMMARIES_SQL = f"""
SELECT city, count(*)::BIGINT AS businesses, {_r2('avg(stars)')} AS avg_stars,
       {_r2('avg(review_count)')} AS avg_reviews,
       count(*) FILTER (WHERE {_IS_RESTAURANT})::BIGINT AS restaurants,
       {_r2(f'avg(stars) FILTER (WHERE {_IS_RESTAURANT})')} AS restaurant_avg_stars,
       {_r2(f'avg(review_count) FILTER (WHERE {_IS_RESTAURANT})')} AS restaurant_avg_reviews
FROM businesses WHERE city IS NOT NULL GROUP BY city
"""

_CITY_ELEMENTS = f"""
SELECT city, unnest(string_split(categories, ';')) AS category, stars, review_count
FROM businesses WHERE {_IS_RESTAURANT}
"""

CITY_CATEGORY_STATS_SQL = f"""
WITH e AS ({_CITY_ELEMENTS})
SELECT category, count(*)::BIGINT AS businesses, sum(review_count)::BIGINT AS reviews,
       {_r2('avg(stars)')} AS avg_stars
FROM e WHERE city = {_BUSIEST_CITY} AND category NOT IN ('Restaurants', 'Food') GROUP BY category
"""

CITY_CATEGORY_MATRIX_SQL = f"""
WITH e AS ({_CITY_ELEMENTS})
SELECT city, category, count(*)::BIGINT AS businesses, sum(review_count)::BIGINT AS reviews,
       {_r2('avg(stars)')} AS avg_stars
FROM e WHERE city IS NOT NULL AND category NOT IN ('Restaurants', 'Food') GROUP BY city, category
"""

RESTAURANT_CATEGORY_COUNTS_SQL = f"""
WITH e AS ({_CITY_ELEMENTS})
SELECT category, count(*)::BIGINT AS n FROM e
WHERE city = {_BUSIEST_CITY} AND NOT regexp_matches(category, '(?i)restaurant|food') GROUP BY category
"""

RESTAURANT_REVIEW_TOTALS_SQL = f"""
SELECT count(*)::BIGINT AS restaurants, coalesce(sum(review_count), 0)::BIGINT AS reviews
FROM businesses WHERE city = {_BUSIEST_CITY} AND {_IS_RESTAURANT}
"""

TOP_CATEGORIES_SQL = f"""
WITH s AS ({CITY_CATEGORY_STATS_SQL}),
r AS (SELECT *, row_number() OVER (ORDER BY businesses DESC, category) AS rank,
             row_number() OVER (ORDER BY reviews DESC, category) AS review_rank FROM s)
SELECT rank::INT AS rank, category, businesses, reviews, review_rank::INT AS review_rank
FROM r WHERE rank <= 10
"""

CITY_REPORT_LINES_SQL = f"""
WITH s AS ({CITY_CATEGORY_STATS_SQL}),
r AS (SELECT *, row_number() OVER (ORDER BY businesses DESC, category) AS rank,
             row_number() OVER (ORDER BY reviews DESC, category) AS review_rank,
             count(*) OVER () AS n FROM s)
SELECT rank::INT AS line_no, category || ':' || businesses AS line FROM r
UNION ALL
SELECT (n + review_rank)::INT, category || ':' || reviews || ':' || printf('%.2f', avg_stars) FROM r
"""

CATEGORY_MEMBERS_SQL = """
WITH e AS (SELECT unnest(string_split(categories, ';')) AS category FROM businesses),
top AS (SELECT category FROM e GROUP BY category ORDER BY count(*) DESC, category LIMIT 1)
SELECT business_id, name, city, stars, review_count FROM businesses
WHERE list_contains(string_split(categories, ';'), (SELECT category FROM top))
"""

BUSINESS_LOOKUP_SQL = """
SELECT business_id, name, city, stars, review_count, categories FROM businesses
WHERE business_id IN (SELECT business_id FROM tips)
"""

BUSINESS_COLUMN_PROFILE_SQL = """
SELECT * FROM (VALUES
 (1, 'business_id', 'string', (SELECT count(business_id) FROM businesses)),
 (2, 'name', 'string', (SELECT count(name) FROM businesses)),
 (3, 'neighborhood', 'string', (SELECT count(neighborhood) FROM businesses)),
 (4, 'address', 'string', (SELECT count(address) FROM businesses)),
 (5, 'city', 'string', (SELECT count(city) FROM businesses)),
 (6, 'state', 'string', (SELECT count(state) FROM businesses)),
 (7, 'postal_code', 'string', (SELECT count(postal_code) FROM businesses)),
 (8, 'latitude', 'double', (SELECT count(latitude) FROM businesses)),
 (9, 'longitude', 'double', (SELECT count(longitude) FROM businesses)),
 (10, 'stars', 'double', (SELECT count(stars) FROM businesses)),
 (11, 'review_count', 'bigint', (SELECT count(review_count) FROM businesses)),
 (12, 'is_open', 'int', (SELECT count(is_open) FROM businesses)),
 (13, 'categories', 'string', (SELECT count(categories) FROM businesses))
) AS t(position, column_name, data_type, non_null)
"""


def _describe(col: str) -> str:
    return (f"SELECT '{col}' AS column_name, count({col})::BIGINT AS n, avg({col}) AS mean, "
            f"stddev_samp({col}) AS std, min({col})::DOUBLE AS min, "
            f"quantile_cont({col}, 0.25) AS q1, quantile_cont({col}, 0.5) AS median, "
            f"quantile_cont({col}, 0.75) AS q3, max({col})::DOUBLE AS max FROM businesses")


BUSINESS_NUMERIC_SUMMARY_SQL = " UNION ALL ".join(_describe(c) for c in bz.NUMERIC_COLUMNS)

CATEGORY_INVERTED_INDEX_SQL = """
WITH p AS (SELECT unnest(string_split(lower(coalesce(categories, '')), ';')) AS category, business_id
           FROM businesses)
SELECT category, list_sort(list(business_id)) AS ids, count(*)::BIGINT AS n FROM p GROUP BY category
"""

NEAREST_COMPETITORS_SQL = f"""
WITH r AS (SELECT business_id, latitude AS lat, longitude AS lon, stars,
                  list_filter(string_split(categories, ';'), lambda c: c NOT IN ('', 'Restaurants', 'Food')) AS kinds
           FROM businesses
           WHERE lower(categories) LIKE '%restaurant%' AND is_open = 1
             AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
pairs AS (SELECT a.business_id, b.business_id AS competitor_id, b.stars AS competitor_stars,
                 2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1.0, pow(sin(radians(a.lat - b.lat) / 2), 2)
                   + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2))))
                   AS distance_km
          FROM r a JOIN r b ON a.business_id <> b.business_id AND list_has_any(a.kinds, b.kinds)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY distance_km, competitor_id)::INT AS rank
           FROM pairs)
SELECT business_id, rank, competitor_id, distance_km, competitor_stars FROM ranked WHERE rank <= 10
"""
