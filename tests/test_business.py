"""Business listing jobs: the small listing cases and the reference SQL at two scales."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from murmur.operators import business as bz
from murmur.operators import counting, quality
from murmur.plans import business_jobs as bj
from murmur.sources.tables import BUSINESSES
from tests.helpers import assert_same, duck, rows_of


def _listing(spark):
    rows = [
        ("b1", "Toronto", 4.0, 10, "Restaurants;Pizza"),
        ("b2", "Toronto", 3.0, 20, "Restaurants;Pizza;Fast Food;Food"),
        ("b3", "Toronto", 5.0, 3, "Shopping"),
        ("b4", "Toronto", 2.5, 7, "Restaurant Supplies"),
        ("b5", "toronto", 1.0, 99, "Restaurants"),
        ("b6", None, 3.0, 5, None),
    ]
    df = spark.createDataFrame(rows, "business_id string, city string, stars double, review_count bigint, categories string")
    return df


def test_city_summary_small(spark):
    row = bz.city_summary(_listing(spark), "Toronto").first()
    assert (row.businesses, row.avg_stars, row.avg_reviews) == (4, 3.62, 10.0)
    assert (row.restaurants, row.restaurant_avg_stars, row.restaurant_avg_reviews) == (3, 3.17, 12.33)
    empty = bz.city_summary(_listing(spark), "Nowhere").first()
    assert empty.businesses == 0 and empty.avg_stars is None and empty.restaurants == 0


def test_category_stats_small(spark):
    stats = {r.category: (r.businesses, r.reviews, r.avg_stars)
             for r in bz.category_stats(bz.in_city(_listing(spark), "Toronto")).collect()}
    assert stats == {"Pizza": (2, 30, 3.5), "Fast Food": (1, 20, 3.0), "Restaurant Supplies": (1, 7, 2.5)}
    counts = dict(rows_of(bz.category_counts(bz.in_city(_listing(spark), "Toronto"))))
    assert counts == {"Pizza": 2}


def test_report_lines_small(spark):
    stats = bz.category_stats(bz.in_city(_listing(spark), "Toronto"))
    lines = [r.line for r in bz.category_report_lines(stats).orderBy("line_no").collect()]
    assert lines == ["Pizza:2", "Fast Food:1", "Restaurant Supplies:1",
                     "Pizza:30:3.50", "Fast Food:20:3.00", "Restaurant Supplies:7:2.50"]


def test_inverted_index_small(spark):
    idx = {r.category: r.ids for r in counting.inverted_index(_listing(spark)).collect()}
    assert idx["restaurants"] == ["b1", "b2", "b5"]
    assert idx["pizza"] == ["b1", "b2"]
    assert idx["food"] == ["b2"] and idx["restaurant supplies"] == ["b4"]
    assert idx[""] == ["b6"]


def test_column_profile_types(spark, sf001):
    got = rows_of(bj.business_column_profile(spark, sf001))
    assert [r[1] for r in sorted(got)] == [f.name for f in BUSINESSES.fields]
    assert dict((r[1], r[2]) for r in got)["review_count"] == "bigint"


def test_quantiles_within_rank_error(spark, sf001):
    con = duck(sf001)
    got = rows_of(bj.business_numeric_quantiles_approx(spark, sf001))
    assert len(got) == 22
    for col, p, value in got:
        vals = sorted(v for (v,) in con.sql(f"SELECT {col}::DOUBLE FROM businesses WHERE {col} IS NOT NULL").fetchall())
        n = len(vals)
        lo = sum(1 for v in vals if v < value) + 1
        hi = sum(1 for v in vals if v <= value)
        assert lo - 0.01 * n <= p * n + 1 and hi + 0.01 * n >= p * n, (col, p, value)


def test_ingest_keeps_every_row(spark, odd_dir, tmp_dir):
    b = spark.read.schema(BUSINESSES).parquet(f"{odd_dir}/businesses.parquet")
    clean = bj.business_ingest(spark, odd_dir, output=tmp_dir)
    bad = spark.read.parquet(f"{tmp_dir}/quarantine")
    assert clean.count() + bad.count() == b.count()
    assert clean.count() == clean.select("business_id").distinct().count()
    first = sorted(rows_of(clean))
    again = bj.business_ingest(spark, odd_dir, output=tmp_dir)
    assert sorted(rows_of(again)) == first


CASES = [
    (bj.city_summary, bj.CITY_SUMMARY_SQL),
    (bj.all_city_summaries, bj.ALL_CITY_SUMMARIES_SQL),
    (bj.city_category_stats, bj.CITY_CATEGORY_STATS_SQL),
    (bj.city_category_matrix, bj.CITY_CATEGORY_MATRIX_SQL),
    (bj.restaurant_category_counts, bj.RESTAURANT_CATEGORY_COUNTS_SQL),
    (bj.restaurant_review_totals, bj.RESTAURANT_REVIEW_TOTALS_SQL),
    (bj.top_categories, bj.TOP_CATEGORIES_SQL),
    (bj.city_report_lines, bj.CITY_REPORT_LINES_SQL),
    (bj.category_members, bj.CATEGORY_MEMBERS_SQL),
    (bj.business_lookup, bj.BUSINESS_LOOKUP_SQL),
    (bj.business_column_profile, bj.BUSINESS_COLUMN_PROFILE_SQL),
    (bj.business_numeric_summary, bj.BUSINESS_NUMERIC_SUMMARY_SQL),
    (bj.category_inverted_index, bj.CATEGORY_INVERTED_INDEX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    import os
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = rows_of(job(spark, data_dir))
    assert_same(got, duck(data_dir).sql(sql).fetchall())
