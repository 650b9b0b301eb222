"""Check-in totals, the key/value reducer, ingestion and category bigrams."""

from __future__ import annotations

import os

import pytest

from murmur.operators import counting
from murmur.plans import checkin_jobs as cj
from tests.helpers import assert_same, duck, rows_of


def test_sum_by_key_small(spark):
    pairs = spark.createDataFrame([("a", "1"), ("a", "x"), ("a", "2"), ("b", "4"), ("b", " -2"),
                                   ("c", "3.0"), ("c", None), ("c", "1e3")], "key string, value string")
    got = {r.key: (r.total, r.n_values) for r in counting.sum_by_key(pairs).collect()}
    assert got == {"a": (3, 2), "b": (2, 2)}


def test_weekday_order_small(spark, tmp_dir):
    rows = [("b1", "Mon", "9:00", "2"), ("b1", "Mon", "10:00", "3"), ("b1", "Sun", "9:00", "1"),
            ("b1", "mon", "9:00", "5"), ("b1", "Thu ", "9:00", "5")]
    spark.createDataFrame(rows, "business_id string, weekday string, hour string, checkins string") \
        .write.parquet(f"{tmp_dir}/checkin_hours.parquet")
    got = rows_of(cj.checkins_by_weekday(spark, tmp_dir, output=f"{tmp_dir}/out"))
    assert sorted(got) == [("b1", "Mon", 1, 5), ("b1", "Sun", 0, 1)]
    assert [r.value for r in spark.read.text(f"{tmp_dir}/out").collect()] == ["b1,Sun,1", "b1,Mon,5"]


def test_ingest_partitions_input(spark, odd_dir, tmp_dir):
    clean = cj.checkin_ingest(spark, odd_dir, output=tmp_dir)
    bad = spark.read.parquet(f"{tmp_dir}/quarantine")
    raw = spark.read.parquet(f"{odd_dir}/checkin_hours.parquet")
    assert clean.count() + bad.count() == raw.count()
    assert bad.where("reason IS NULL").count() == 0


CASES = [
    (cj.checkins_by_weekday, cj.CHECKINS_BY_WEEKDAY_SQL),
    (cj.checkin_totals_by_business, cj.CHECKIN_TOTALS_BY_BUSINESS_SQL),
    (cj.checkins_by_category_weekday, cj.CHECKINS_BY_CATEGORY_WEEKDAY_SQL),
    (cj.checkin_ingest, cj.CHECKIN_INGEST_SQL),
    (cj.tip_ingest, cj.TIP_INGEST_SQL),
    (cj.top_bigrams_per_category, cj.TOP_BIGRAMS_PER_CATEGORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(rows_of(job(spark, data_dir)), duck(data_dir).sql(sql).fetchall())
