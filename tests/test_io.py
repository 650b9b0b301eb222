"""File readers and writers: round trips through a fresh temporary folder."""

from __future__ import annotations

import os

from murmur.sources import files


def test_csv_doubled_quotes_and_newlines(spark, tmp_dir):
    path = os.path.join(tmp_dir, "b.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('business_id,name,review_count,categories\n')
        f.write('b1,"Joe""s ""Best"", Inc",10,Restaurants;Pizza\n')
        f.write('b2,"two\nlines",3,\n')
    df = files.csv_scan(spark, path, "business_id string, name string, review_count bigint, categories string",
                        multi_line=True)
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("b1", 'Joe"s "Best", Inc', 10, "Restaurants;Pizza"), ("b2", "two\nlines", 3, None)]
    pos = files.csv_positional_scan(spark, path, {"id": 0, "count": 2}, multi_line=True)
    assert sorted(tuple(r) for r in pos.collect()) == [("b1", "10"), ("b2", "3"), ("business_id", "review_count")]


def test_kv_and_edge_round_trip(spark, tmp_dir):
    pairs = spark.createDataFrame([("b", "2"), ("a", "1"), ("c", "x\ty")], "k string, v string")
    files.kv_text_sink(pairs, f"{tmp_dir}/kv", keys=["k"], values=["v"])
    back = [tuple(r) for r in files.kv_text_scan(spark, f"{tmp_dir}/kv").collect()]
    assert back == [("a", "1"), ("b", "2"), ("c", "x\ty")]
    edges = spark.createDataFrame([("u1", "u2"), ("u1", "u3")], "src string, dst string")
    files.edge_list_sink(edges, f"{tmp_dir}/edges")
    assert sorted(tuple(r) for r in files.edge_list_scan(spark, f"{tmp_dir}/edges").collect()) == \
        [("u1", "u2"), ("u1", "u3")]


def test_table_name_for_input():
    assert files.table_name_for("/data/RC_2019-04_small.json") == "RC201904small"
