"""Sparse matrix product against NumPy, and the pipeline adapter with MLlib stages."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, CountVectorizer

from murmur.operators.pipeline import terms_stage
from murmur.operators.tfidf import sparse_matmul


def test_sparse_matmul_matches_numpy(spark):
    rng = np.random.default_rng(7)
    a = rng.integers(-2, 3, size=(5, 4)) * (rng.random((5, 4)) < 0.5)
    b = rng.integers(-2, 3, size=(4, 6)) * (rng.random((4, 6)) < 0.5)

    def coords(m):
        return [(int(i), int(j), float(m[i, j])) for i, j in zip(*np.nonzero(m))]

    left = spark.createDataFrame(coords(a), "i long, j long, value double")
    right = spark.createDataFrame(coords(b), "i long, j long, value double")
    got = {(r.i, r.j): r.value for r in sparse_matmul(left, right).collect()}
    want = {(i, j): v for i, j, v in coords(a @ b)}
    assert got == want


def test_pipeline_with_mllib_stages(spark):
    docs = spark.createDataFrame([("g1", "Cat cat, dog!"), ("g2", "dog fish bird"), ("g3", "fish bird bird 42")],
                                 "subreddit string, body string")
    model = Pipeline(stages=[terms_stage(), CountVectorizer(inputCol="terms", outputCol="tf"),
                             IDF(inputCol="tf", outputCol="tfidf")]).fit(docs)
    rows = {r.subreddit: r.terms for r in model.transform(docs).collect()}
    assert rows["g1"] == ["cat", "cat", "dog"] and rows["g3"] == ["fish", "bird", "bird"]
