"""Clusters of sparse vectors, exact quantiles and the community jobs that use them."""

import os
import random

import numpy as np
import pytest

from murmur.operators import clustering
from murmur.operators.quantiles import quantiles
from murmur.plans import similarity_jobs as sj
from tests.helpers import assert_same, duck, rows_of


def _check_clusters(found, vectors, k):
    """No vector is nearer to another cluster's mean, and there are as many clusters as there can be."""
    terms = sorted({t for v in vectors.values() for t in v})
    points = {row: np.array([v.get(t, 0.0) for t in terms]) for row, v in vectors.items()}
    assert found.keys() == points.keys()
    clusters = sorted(set(found.values()))
    assert clusters == list(range(min(k, len({tuple(p.round(9)) for p in points.values()}))))
    means = {c: np.mean([points[r] for r in found if found[r] == c], axis=0) for c in clusters}
    for row, point in points.items():
        own = np.linalg.norm(point - means[found[row]])
        assert own <= min(np.linalg.norm(point - mean) for mean in means.values()) + 1e-6


@pytest.mark.parametrize("k", [1, 4, 50])
def test_clusters_of_small_vectors(spark, k):
    rng = random.Random(k)
    vectors = {f"r{i:02}": {t: rng.choice([0.5, 1.0, 2.0]) for t in rng.sample("abcd", rng.randint(1, 3))} for i in range(30)}
    vectors |= {"zero": {}, "nought": {}} | {f"same{i}": {"a": 7.0} for i in range(5)}
    table = [(row, term, weight) for row, v in vectors.items() for term, weight in v.items()]
    found = clustering.cluster(spark.createDataFrame(table, "row string, term string, weight double"),
                               spark.createDataFrame([(row,) for row in vectors], "row string"), k)
    _check_clusters(dict(rows_of(found)), vectors, k)


def test_clusters_of_nothing(spark):
    empty = spark.createDataFrame([], "row string, term string, weight double")
    assert rows_of(clustering.cluster(empty, empty.select("row"))) == []


def test_subreddit_clusters(spark, sf001):
    p = sj.fit_profiles(spark.read.parquet(f"{sf001}/comments.parquet"), min_length=15000)
    vectors = {r[0]: {} for r in p.kept.collect()}
    for name, term, weight in p.normalized.collect():
        vectors[name][term] = weight
    assert len(vectors) > 5
    _check_clusters(dict(rows_of(sj.subreddit_clusters(spark, sf001, k=5, min_length=15000))), vectors, 5)


def test_quantiles_equal_numpy(spark):
    rng = random.Random(1)
    rows = [(g, rng.choice([None, float(rng.randint(-9, 9)), rng.random()])) for g in ["hot"] * 500 + ["a", "b", "b", None] * 3]
    rows += [("none", None)]
    found = dict(rows_of(quantiles(spark.createDataFrame(rows, "g string, v double"), "g", "v", [0, 0.25, 0.5, 0.9, 1])))
    groups = {g: [v for h, v in rows if h == g and v is not None] for g, _ in rows}
    expected = {g: np.quantile(v, [0, 0.25, 0.5, 0.9, 1]) for g, v in groups.items() if v}
    assert found.keys() == expected.keys()
    assert all(np.allclose(found[g], q) for g, q in expected.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_score_summary_matches_sql(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(rows_of(sj.subreddit_score_summary(spark, data_dir)), duck(data_dir).sql(sj.SUBREDDIT_SCORE_SUMMARY_SQL).fetchall())
