"""Nearest places with a common label, against every pair compared."""

from __future__ import annotations

import math
import os
import random

import pytest

from murmur.operators.nearby import nearest_sharing_label
from murmur.plans import business_jobs as bj
from tests.helpers import assert_same, duck, rows_of

SCHEMA = "id string, lat double, lon double, labels array<string>"


def _km(a, b):
    (la, lo), (lb, ob) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - ob) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, h)))


def _every_pair(rows, k):
    out = []
    for i, lat, lon, labels in rows:
        near = sorted((_km((lat, lon), (b, c)), j) for j, b, c, other in rows
                      if j != i and set(labels) & set(other))
        out += [(i, r, j, d) for r, (d, j) in enumerate(near[:k], 1)]
    return out


def test_every_pair_with_crowds_poles_and_date_line(spark):
    rng = random.Random(5)
    rows = []
    for n in range(150):  # a dense town, one crowded address in it, and places all over the globe
        rows.append((f"t{n:03}", 43.6 + rng.gauss(0, 0.02), -79.4 + rng.gauss(0, 0.02), rng.sample("abc", 2)))
        if n < 40:
            rows.append((f"m{n:03}", 43.65, -79.38, ["a"] if n % 2 else ["a", "b"]))
        if n < 60:
            rows.append((f"w{n:03}", math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180), ["a", "d"]))
    rows += [("p1", 90.0, 0.0, ["pole"]), ("p2", 90.0, 120.0, ["pole"]), ("p3", 89.9, -60.0, ["pole"]),
             ("d1", 0.0, 179.999, ["line"]), ("d2", 0.0, -179.999, ["line"]), ("d3", 0.0, 170.0, ["line"]),
             ("x1", 10.0, 10.0, ["only one"])]
    assert_same(rows_of(nearest_sharing_label(spark.createDataFrame(rows, SCHEMA), 4)), _every_pair(rows, 4), 5)


def test_odd_places(spark):
    rows = [("a", 1.0, 1.0, ["x", "x", None]), ("b", 1.0, 1.0, ["x"]), ("b", 1.0, 1.0, ["x"]), ("c", None, 1.0, ["x"]),
            ("d", float("nan"), 1.0, ["x"]), ("e", 91.0, 1.0, ["x"]), ("f", 1.0, 1.0, None), ("g", 1.0, 1.0, []),
            (None, 1.0, 1.0, ["x"]), ("h", 1.0, 1.0, [None])]
    assert rows_of(nearest_sharing_label(spark.createDataFrame(rows, SCHEMA)).orderBy("id")) == [
        ("a", 1, "b", 0.0), ("b", 1, "a", 0.0)]
    assert nearest_sharing_label(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_competitors_match_sql(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = rows_of(bj.nearest_competitors(spark, data_dir))
    assert got
    assert_same(got, duck(data_dir).sql(bj.NEAREST_COMPETITORS_SQL).fetchall())
