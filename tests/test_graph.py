"""Friendship graph jobs: small lists, reference SQL, and a union-find check of components."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from murmur.operators import graph
from murmur.sources.tables import REVIEWERS
from tests.helpers import  rows_of


def _users(spark, rows):
    t = dt.datetime(2026, 1, 1)
    full = [(u, "n", 1, t, f, 0, 3.0, t) for u, f in rows]
    return spark.createDataFrame(full, REVIEWERS)


SMALL = [("a", "b, c, b"), ("b", "a"), ("c", "d"), ("d", "None"), ("e", "xNonex, a")]


def test_small_edges_and_degrees(spark):
    users = _users(spark, SMALL)
    edges = graph.friend_edges(users)
    assert sorted(rows_of(edges)) == [("a", "b"), ("a", "c"), ("c", "d")]
    assert dict(rows_of(graph.node_degrees(edges))) == {"a": 2, "c": 2, "b": 1, "d": 1}
    row = graph.graph_summary(edges).first()
    assert (row.nodes, row.edges, row.avg_degree) == (4, 3, 1.5)
    assert rows_of(graph.one_way_friendships(users)) == [("a", "c")]
    ranks = {r.node: r.rank for r in graph.ranked_degrees(edges).collect()}
    assert ranks == {"a": 1, "c": 2, "b": 3, "d": 4}


def test_latest_version_wins(spark):
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    rows = [("a", "n", 1, t1, "b", 0, 3.0, t1), ("a", "n", 2, t1, "b, c", 0, 3.0, t2),
            ("a", "n", 2, t1, "b, c", 0, 3.0, t2)]
    users = spark.createDataFrame(rows, REVIEWERS)
    got = rows_of(graph.latest_versions(users).select("user_id", "friends"))
    assert got == [("a", "b, c")]


def test_empty_graph_summary(spark):
    users = _users(spark, [("d", "None")])
    row = graph.graph_summary(graph.friend_edges(users)).first()
    assert (row.nodes, row.edges, row.avg_degree) == (0, 0, None)


def _union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for x in list(parent):
        members.setdefault(find(x), []).append(x)
    return sorted((x, min(m), len(m)) for m in members.values() for x in m)


def test_components_match_union_find(spark):
    rows = [("a", "b"), ("b", "c"), ("x", "y"), ("c", "d"), ("e", "d"), ("p", "q"), ("q", "r"), ("r", "a")]
    edges = spark.createDataFrame(rows, "src string, dst string")
    assert sorted(rows_of(graph.connected_components(edges))) == _union_find(rows)


def test_two_hop_small_with_hot_middle(spark):
    rows = [("h", x) for x in "abcdef"] + [("a", "b"), ("f", "g"), ("g", "z"), ("a", "q")]
    edges = spark.createDataFrame(rows, "src string, dst string").select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    exact = {r.node: r.two_hop for r in graph.two_hop_counts(edges, hot_degree=10**9).collect()}
    split = {r.node: r.two_hop for r in graph.two_hop_counts(edges, hot_degree=2).collect()}
    assert exact == split
    assert exact["a"] == 4 and exact["g"] == 1 and exact["z"] == 1
