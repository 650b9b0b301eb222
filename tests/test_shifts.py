"""Month-to-month changes of a community's terms."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from murmur.operators.shifts import monthly_shift
from murmur.plans import similarity_jobs as sj
from tests.helpers import assert_same, duck, rows_of


def _day(month, year=2026):
    return dt.date(year, month, 1)


def test_gaps_new_years_and_months_without_terms(spark):
    vectors = spark.createDataFrame(
        [("g", _day(12, 2025), "cat", 1.0), ("g", _day(1), "cat", 0.6), ("g", _day(1), "dog", 0.8),
         ("g", _day(4), "cat", 1.0), ("h", _day(1), "cat", 1.0)], "g string, month date, term string, weight double")
    months = spark.createDataFrame(
        [("g", _day(12, 2025)), ("g", _day(1)), ("g", _day(2)), ("g", _day(4)), ("h", _day(1)), ("h", _day(2))],
        "g string, month date")
    got = rows_of(monthly_shift(vectors, months, "g"))
    assert_same(got, [("g", _day(12, 2025), None, []), ("g", _day(1), 0.6, ["dog"]), ("g", _day(2), 0.0, []),
                      ("g", _day(4), None, []), ("h", _day(1), None, []), ("h", _day(2), 0.0, [])])
    assert monthly_shift(vectors.limit(0), months.limit(0), "g").count() == 0


def test_comments_with_gaps_and_repeats_are_read_before_the_result(spark, tmp_dir):
    january, february, march = (dt.datetime(2026, month, 3) for month in (1, 2, 3))
    # Bodies of g, k and of no community reach 27 letters, spaces and joins; those of h stop at 26.
    comments = [("1", "g", "cat", january), ("1", "g", "cat", january), ("2", "g", "dog", january),
                ("3", "g", "Cat, dog dog!", february), ("4", "g", "cow", None), ("5", "g", None, march),
                ("6", "k", "sun sun sun sun sun sun sun", january), ("7", None, "owl owl owl owl owl owl owl", january),
                ("8", "h", "fog fog fog", january), ("9", "h", "fog fog fog fo", february)]
    spark.createDataFrame(comments, "comment_id string, subreddit string, body string, created_utc timestamp").write.parquet(
        f"{tmp_dir}/comments.parquet")
    got = sj.subreddit_monthly_shift(spark, tmp_dir, min_length=27)
    assert_same(rows_of(got), [("g", _day(1), None, []), ("g", _day(2), 0.8, ["dog"]), ("g", None, None, []),
                               ("k", _day(1), None, [])])
    assert got.inputFiles() == []


@pytest.mark.parametrize("scale,min_length", [("sf0.01", 50000), ("sf0.01", 15000), ("odd", 50000)])
def test_monthly_shift_matches_sql(spark, scale, min_length):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = rows_of(sj.subreddit_monthly_shift(spark, data_dir, min_length))
    assert got
    sql = sj.SUBREDDIT_MONTHLY_SHIFT_SQL.replace(">= 50000", f">= {min_length}")
    assert_same(got, duck(data_dir).sql(sql).fetchall())
