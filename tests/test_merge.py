"""Merging batches and monthly dumps into stored tables."""

import re
from datetime import date, datetime

from murmur.operators import merge

COMMENTS = "comment_id string, subreddit string, author string, body string, score long, created_utc timestamp"


def dump(spark, *rows):
    return spark.createDataFrame([(i, group, "a", "text", 1, at) for i, group, at in rows], COMMENTS)


def ids(spark, table):
    return sorted(r.comment_id for r in merge.merged_comments(spark, table).collect())


def test_month_is_replaced_even_by_nothing(spark, tmp_dir):
    table, bad = f"{tmp_dir}/table", f"{tmp_dir}/bad"
    january, february = date(2020, 1, 1), date(2020, 2, 1)
    first = dump(spark, ("a", "x", datetime(2020, 1, 5)), ("b", "x", datetime(2020, 1, 31, 23)))
    merge.merge_month_dump(first, january, table, bad)
    merge.merge_month_dump(dump(spark, ("c", "x", datetime(2020, 2, 1)), ("d", "x", datetime(2020, 1, 9))), february, table, bad)
    merge.merge_month_dump(first, january, table, bad)
    assert ids(spark, table) == ["a", "b", "c"]
    merge.merge_month_dump(dump(spark, ("a", None, datetime(2020, 1, 5)), (None, "x", datetime(2020, 1, 5))), january, table, bad)
    assert ids(spark, table) == ["c"]
    assert sorted(r.reason for r in spark.read.parquet(bad).collect()) == ["null comment_id", "null subreddit"]


def test_dump_is_run_once_and_replaced_rows_are_not_read(spark, tmp_dir):
    table, bad, january = f"{tmp_dir}/table", f"{tmp_dir}/bad", date(2020, 1, 1)
    runs = spark.sparkContext.accumulator(0)

    def arriving(rows):
        runs.add(1)
        return rows

    source = dump(spark, ("a", "x", datetime(2020, 1, 5)), ("a", "x", datetime(2020, 1, 5)), ("b", None, datetime(2020, 1, 5)),
                  ("b", None, datetime(2020, 1, 5)), ("c", "x", None), (None, None, None)).coalesce(1)
    for turn in (1, 2):
        merge.merge_month_dump(source.mapInPandas(arriving, COMMENTS), january, table, bad)
        assert runs.value == turn
    assert ids(spark, table) == ["a"]
    reasons = sorted(r.reason for r in spark.read.parquet(bad).collect())
    assert reasons == ["null comment_id"] * 2 + ["null created_utc"] * 2 + ["null subreddit"] * 4
    plan = merge.merged_comments(spark, table)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*dynamicpruning", plan)


def test_upsert_keeps_newest_and_writes_only_the_batch(spark, tmp_dir):
    profiles = lambda *rows: spark.createDataFrame(
        [(u, n, datetime(2020, 1, d)) for u, n, d in rows], "user_id string, name string, updated_at timestamp")
    table = f"{tmp_dir}/profiles"
    merge.upsert_latest(profiles(*((f"u{i}", "old", 5) for i in range(100))), table)
    files = set(spark.read.parquet(table).inputFiles())
    late, new = profiles(("u1", "older", 4)), profiles(("u2", "new", 6), ("u2", "older", 3))
    for batch in (new, late, new):
        merge.upsert_latest(batch, table)
    assert files < set(spark.read.parquet(table).inputFiles())
    assert spark.read.parquet(table).count() == 103
    names = {r.user_id: r.name for r in merge.current_rows(spark, table).collect()}
    assert len(names) == 100 and names["u1"] == "old" and names["u2"] == "new"


def test_upserted_table_compacts_itself(spark, tmp_dir):
    table, expected = f"{tmp_dir}/profiles", {}
    for turn in range(11):
        rows = [("same", "new", datetime(2020, 1, 9)), (f"u{turn % 3}", f"n{turn}", datetime(2020, 1, 1 + turn))]
        merge.upsert_latest(spark.createDataFrame(rows, "user_id string, name string, updated_at timestamp"), table, every=4)
        expected |= {user: name for user, name, _ in rows}
        current = merge.current_rows(spark, table)
        assert {r.user_id: r.name for r in current.collect()} == expected and current.count() == len(expected)
    scanned = merge.current_rows(spark, table).where("user_id = 'u1'")
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(user_id,u1)" in plan
    # Loads 5 and 10 hold all rows; the filter on the load picks the folders that are read.
    assert re.search(r"PartitionFilters: \[[^]]*load#\d+ >= 10\)", plan)
