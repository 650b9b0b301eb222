"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
import os

import duckdb

PROJECT_TABLES = ["businesses", "reviewers", "tips", "checkin_hours", "tweet_messages", "comments", "partner_profiles",
                  "sentiment_lexicon", "topic_tags", "watch_tags"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every project table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_rows(actual: list[tuple], expected: list[tuple], places: int = 6) -> bool:
    a = sorted((tuple(_norm(v, places) for v in r) for r in actual), key=repr)
    e = sorted((tuple(_norm(v, places) for v in r) for r in expected), key=repr)
    return a == e


def assert_same(actual: list[tuple], expected: list[tuple], places: int = 6) -> None:
    a = sorted((tuple(_norm(v, places) for v in r) for r in actual), key=repr)
    e = sorted((tuple(_norm(v, places) for v in r) for r in expected), key=repr)
    if a != e:
        sa, se = set(a), set(e)
        raise AssertionError(
            f"{len(a)} rows vs {len(e)} expected; only actual: {sorted(sa - se, key=repr)[:5]}; "
            f"only expected: {sorted(se - sa, key=repr)[:5]}")
