"""Community TF-IDF and similarity: the small comment case, MLlib agreement and reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from murmur.operators import tfidf as tv
from murmur.plans import similarity_jobs as sj
from murmur.sources.tables import COMMENTS
from tests.helpers import assert_same, duck, rows_of


def _comments(spark, rows):
    t = dt.datetime(2026, 1, 1)
    full = [(f"c{i}", g, "x", body, 1, t) for i, (g, body) in enumerate(rows)]
    return spark.createDataFrame(full, COMMENTS)


SMALL = [("g1", "Cat cat, dog!"), ("g1", "the fish"), ("g2", "dog fish bird"), ("g3", "fish bird bird 42")]


def test_small_case(spark):
    p = sj.fit_profiles(_comments(spark, SMALL), min_length=0)
    lengths = {r.subreddit: r.clean_length for r in p.lengths.collect()}
    assert lengths == {"g1": 20, "g2": 13, "g3": 15}
    assert p.n == 3
    weights = {(r.subreddit, r.term): r.weight for r in p.weights.where("weight > 0").collect()}
    expected = {("g1", "cat"): 1.386294, ("g1", "dog"): 0.287682, ("g2", "bird"): 0.287682,
                ("g2", "dog"): 0.287682, ("g3", "bird"): 0.575364}
    assert {k: round(v, 6) for k, v in weights.items()} == expected
    cos = {(r.subreddit, r.other): round(r.cosine, 6)
           for r in tv.cosine_similarity(p.normalized, "subreddit").collect()}
    assert cos == {("g1", "g2"): 0.143677, ("g2", "g1"): 0.143677, ("g2", "g3"): 0.707107, ("g3", "g2"): 0.707107}
    near = {r.subreddit: r.other for r in
            tv.top_neighbors(tv.cosine_similarity(p.normalized, "subreddit"), "subreddit", k=1).collect()}
    assert near == {"g1": "g2", "g2": "g3", "g3": "g2"}


def test_unit_vectors_and_symmetry(spark, sf001):
    p = sj._fit(spark, sf001, 15000)
    for _, s in rows_of(p.normalized.groupBy("subreddit").agg(F.sum(F.col("weight") ** 2))):
        assert abs(s - 1) < 1e-9
    cos = {(a, b): c for a, b, c in rows_of(tv.cosine_similarity(p.normalized, "subreddit"))}
    assert cos and all(abs(cos[(b, a)] - c) < 1e-12 and 0 < c <= 1 + 1e-12 for (a, b), c in cos.items())


def test_agrees_with_mllib(spark):
    from pyspark.ml.feature import IDF, CountVectorizer
    p = sj.fit_profiles(_comments(spark, SMALL), min_length=0)
    docs = p.tf.groupBy("subreddit").agg(F.flatten(F.collect_list(F.array_repeat("term", F.col("tf").cast("int")))).alias("t"))
    cv = CountVectorizer(inputCol="t", outputCol="v").fit(docs)
    model = IDF(inputCol="v", outputCol="w").fit(cv.transform(docs))
    vocab = cv.vocabulary
    got = {}
    for row in model.transform(cv.transform(docs)).collect():
        for i, w in zip(row.w.indices, row.w.values):
            if w > 0:
                got[(row.subreddit, vocab[i])] = round(w, 9)
    mine = {(r.subreddit, r.term): round(r.weight, 9) for r in p.weights.where("weight > 0").collect()}
    assert got == mine


def test_pruned_cosines_within_bound(spark, sf001):
    p = sj._fit(spark, sf001, 15000)
    exact = {(a, b): c for a, b, c in rows_of(tv.cosine_similarity(p.normalized, "subreddit"))}
    approx = {(a, b): c for a, b, c in rows_of(tv.cosine_similarity(tv.pruned_vectors(p.normalized, "subreddit", 0.009), "subreddit"))}
    for key, c in approx.items():
        assert abs(c - exact[key]) <= 0.02
    for key, c in exact.items():
        assert c <= 0.02 or key in approx


def test_likely_pairs_are_complete_and_few(spark, sf001):
    p = sj._fit(spark, sf001, 5000)
    vectors = p.normalized.checkpoint()
    exact = {(a, b): c for a, b, c in rows_of(tv.cosine_similarity(vectors, "subreddit"))}
    pairs = set(rows_of(tv.likely_pairs(vectors, "subreddit", 0.05)))
    assert {pair for pair, c in exact.items() if c >= 0.05 and pair[0] < pair[1]} <= pairs
    assert len(pairs) < 0.1 * p.n * (p.n - 1) / 2
    for a, b, c in rows_of(tv.cosines_of_pairs(spark.createDataFrame(list(pairs), "a string, b string"), vectors, "subreddit")):
        assert abs(c - exact[(a, b)]) < 1e-9


def test_likely_pairs_of_arbitrary_vectors(spark):
    rng = random.Random(3)
    rows = []
    for g in range(60):
        weights = {t: rng.random() ** 8 for t in range(40) if rng.random() < 0.4 or t < 3}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        rows += [(f"g{g:02}", f"t{t:02}", w / norm) for t, w in weights.items()]
    vectors = spark.createDataFrame(rows, "g string, term string, weight double")
    for least in (0.05, 0.5):
        wanted = {(a, b) for a, b, c in rows_of(tv.cosine_similarity(vectors, "g")) if a < b and c >= least}
        assert wanted and wanted <= set(rows_of(tv.likely_pairs(vectors, "g", least)))


def test_approximate_neighbours_hold_all_similar_ones(spark, sf001):
    exact = {(r.subreddit, r.other): r.cosine for r in sj.subreddit_neighbors(spark, sf001, 5000).collect()}
    found = {(r.subreddit, r.other): r.cosine for r in sj.approx_subreddit_neighbors(spark, sf001, 5000).collect()}
    similar = [pair for pair, c in exact.items() if c >= 0.05]
    assert similar and sum(pair in found for pair in similar) >= 0.9 * len(similar)
    assert all(abs(c - exact[pair]) <= 0.02 for pair, c in found.items() if pair in exact)


def test_stop_words_list_is_spark_default(spark):
    assert sj.MATCHABLE_STOP_WORDS == [w for w in tv.english_stop_words() if "'" not in w]


def test_profiles_table_and_jsonl(spark, sf001, tmp_dir):
    spark.read.parquet(f"{sf001}/comments.parquet").write.json(f"{tmp_dir}/comment-dump_1.json")
    got = sj.subreddit_profiles_from_jsonl(spark, f"{tmp_dir}/comment-dump_1.json", min_length=15000,
                                           location=f"{tmp_dir}/table")
    assert spark.catalog.tableExists("commentdump1")
    sql = sj.SUBREDDIT_PROFILES_SQL.replace(">= 50000", ">= 15000")
    assert_same(rows_of(got), duck(sf001).sql(sql).fetchall())


CASES = [
    (sj.group_documents, sj.GROUP_DOCUMENTS_SQL),
    (sj.group_clean_lengths, sj.GROUP_CLEAN_LENGTHS_SQL),
    (sj.comment_tokens, sj.COMMENT_TOKENS_SQL),
    (sj.subreddit_vocabulary, sj.SUBREDDIT_VOCABULARY_SQL),
    (sj.subreddit_term_frequencies, sj.SUBREDDIT_TERM_FREQUENCIES_SQL),
    (sj.subreddit_tfidf, sj.SUBREDDIT_TFIDF_SQL),
    (sj.subreddit_tfidf_normalized, sj.SUBREDDIT_TFIDF_NORMALIZED_SQL),
    (sj.subreddit_index, sj.SUBREDDIT_INDEX_SQL),
    (sj.subreddit_cosine_similarity, sj.SUBREDDIT_COSINE_SIMILARITY_SQL),
    (sj.subreddit_dot_products, sj.SUBREDDIT_DOT_PRODUCTS_SQL),
    (sj.subreddit_top_terms, sj.SUBREDDIT_TOP_TERMS_SQL),
    (sj.subreddit_neighbors, sj.SUBREDDIT_NEIGHBORS_SQL),
    (sj.subreddit_similarity_rows, sj.SUBREDDIT_SIMILARITY_ROWS_SQL),
    (sj.subreddit_profiles, sj.SUBREDDIT_PROFILES_SQL),
    (sj.tfidf_fit_then_apply, sj.TFIDF_FIT_THEN_APPLY_SQL),
    (sj.comment_nearest_subreddit, sj.COMMENT_NEAREST_SUBREDDIT_SQL),
    (sj.comment_ingest, sj.COMMENT_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(rows_of(job(spark, data_dir)), duck(data_dir).sql(sql).fetchall())


LOW = ["subreddit_cosine_similarity", "subreddit_neighbors", "subreddit_profiles", "subreddit_dot_products",
       "subreddit_top_terms", "subreddit_similarity_rows", "subreddit_vocabulary"]


@pytest.mark.parametrize("job,sql", [c for c in CASES if c[0].__name__ in LOW], ids=LOW)
def test_matches_reference_sql_many_groups(spark, sf001, job, sql):
    got = rows_of(job(spark, sf001, min_length=15000))
    assert_same(got, duck(sf001).sql(sql.replace(">= 50000", ">= 15000")).fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_category_top_terms_matches_sql(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = rows_of(sj.category_top_terms(spark, data_dir))
    assert_same(got, duck(data_dir).sql(sj.CATEGORY_TOP_TERMS_SQL).fetchall())


@pytest.mark.parametrize("at_once", [2, 500])
def test_nearest_groups_in_blocks(spark, monkeypatch, at_once):
    monkeypatch.setattr(tv, "PROFILES_AT_ONCE", at_once)
    profiles = [("b", 0, 1.0), ("a", 0, 1.0), ("c", 1, 0.6), ("c", 2, 0.8), ("d", 2, 1.0), ("e", 4, 1.0)]
    vectors = [("tie", 0, 1.0), ("mixed", 1, 0.6), ("mixed", 2, 0.8), ("stranger", 3, 1.0)]
    found = tv.nearest_groups(spark.createDataFrame(vectors, "id string, term int, weight double"),
                              spark.createDataFrame(profiles, "group string, term int, weight double"))
    assert sorted((r.id, r.group, round(r.cosine, 9)) for r in found.collect()) == [("mixed", "c", 1.0), ("tie", "a", 1.0)]
