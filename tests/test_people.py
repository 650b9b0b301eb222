"""Influence, suggestions to users and for topics, friendship history, component sizes and scorecards."""

import datetime as dt
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from murmur.operators import graph, influence
from murmur.plans import tweet_jobs as tj
from tests.helpers import  rows_of


def _solved(links):
    """Influence by solving the linear equations."""
    nodes = sorted({n for link in links for n in link})
    at = {n: i for i, n in enumerate(nodes)}
    out = Counter(source for source, _ in links)
    share = np.zeros((len(nodes), len(nodes)))
    for source, target in links:
        share[at[target], at[source]] = 1 / out[source]
    for node in nodes:
        if not out[node]:
            share[:, at[node]] = 1 / len(nodes)
    return dict(zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * share, np.full(len(nodes), 0.15 / len(nodes)))))


def _check_influence(found, links):
    exact = _solved(links)
    assert found.keys() == exact.keys() and abs(sum(found.values()) - 1) < 1e-3
    assert all(abs(found[node] - value) <= 1e-3 * value for node, value in exact.items())


@pytest.mark.parametrize("links", [
    [(f"c{i}", f"c{i + 1}") for i in range(40)] + [("c40", "c0")],  # a ring
    [(f"f{i}", to) for i in range(50) for to in ("star", f"f{i + 1}", f"f{i + 2}")],  # all link to one that links to nobody
    [("a", "b")]], ids=["ring", "star", "pair"])
def test_influence_solves_the_equations(spark, links):
    _check_influence(dict(rows_of(influence.influence(spark.createDataFrame(links, "source string, target string")))), links)


def test_influence_without_links(spark):
    assert rows_of(influence.influence(spark.createDataFrame([], "source string, target string"))) == []


def _suggested(edges, k):
    friends = {}
    for a, b in edges:
        friends.setdefault(a, set()).add(b)
        friends.setdefault(b, set()).add(a)
    rows = []
    for node, own in friends.items():
        shared = Counter(other for friend in own for other in friends[friend] if other != node and other not in own)
        best = sorted(shared.items(), key=lambda x: (-x[1], x[0]))[:k]
        rows += [(node, rank, other, n) for rank, (other, n) in enumerate(best, 1)]
    return rows


def test_friendship_history_rebuilds_every_date(spark):
    at = lambda day: dt.datetime(2026, 1, day)
    rows = [("u", "a, b, u, a", 1), ("u", "a", 3), ("u", "None", 5), ("u", "b, a", 7), ("v", "u", 2)]
    profiles = spark.createDataFrame([(u, f, at(d)) for u, f, d in rows], "user_id string, friends string, updated_at timestamp")
    assert sorted(rows_of(graph.listing_periods(profiles))) == [
        ("u", "a", at(1), at(5)), ("u", "a", at(7), None), ("u", "b", at(1), at(3)), ("u", "b", at(7), None), ("v", "u", at(2), None)]


def test_a_given_score_replaces_the_default(spark, sf001):
    default = {(r.day, r.topic): r for r in tj.topic_daily_sentiment(spark, sf001).collect()}
    ids = spark.read.parquet(f"{sf001}/tweet_messages.parquet").select("tweet_id").distinct()
    given = tj.topic_daily_sentiment(spark, sf001, ids.withColumn("score", F.lit(0.25))).collect()
    assert {(r.day, r.topic): r.tweets for r in given} == {key: r.tweets for key, r in default.items()}
    assert {r.score for r in given} == {0.25} != {r.score for r in default.values()}
