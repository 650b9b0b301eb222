"""Tokenisers and n-gram counts: small cases, laws and the DuckDB reference SQL."""

from __future__ import annotations

from pyspark.sql import functions as F

from murmur.functions import text as tx
from murmur.operators import counting
from murmur.plans import text_jobs
from tests.helpers import assert_same, duck, rows_of

TIPS = [
    ("Great...food, don't miss!",),
    ("$5 for 2nd 4.5 5-star",),
    ("nice café here",),
    ("it’s 50¢ ok",),
    ("",),
    (None,),
    ("tab\tand nbsp  CRLF\r\nline",),
]


def _tokens(spark, fn):
    df = spark.createDataFrame(TIPS, "text string")
    return [r[0] for r in df.select(fn(F.col("text"))).collect()]


def test_ascii_tokens(spark):
    got = _tokens(spark, tx.ascii_tokens)
    assert got[0] == ["great", "food", "dont", "miss"]
    assert got[1] == ["for", "2nd", "5star"]
    assert got[2] == ["nice", "here"]
    assert got[3] == ["ok"]
    assert got[4] == [] and got[5] == []
    assert got[6] == ["tab", "and", "nbsp", "crlf", "line"]


def test_loose_tokens(spark):
    got = _tokens(spark, tx.loose_tokens)
    assert got[2] == ["nice", "café", "here"]
    assert got[3] == ["it", "s", "ok"]
    assert got[1] == ["for", "2nd", "5star"]


def test_gram_counts_small(spark):
    df = spark.createDataFrame(TIPS[:5], "text string")
    uni = dict(rows_of(counting.unigram_counts(df)))
    bi = dict(rows_of(counting.bigram_counts(df)))
    tri = dict(rows_of(counting.trigram_counts(df)))
    assert len(uni) == 10 and set(uni.values()) == {1}
    assert len(bi) == 6 and bi["nice here"] == 1
    assert len(tri) == 3


def test_gram_law_sf(spark, sf001):
    tips = text_jobs.counted_tips(spark, sf001)
    w = tips.select(F.size(tx.ascii_tokens(F.col("text"))).alias("w"))
    for n, fn in [(1, counting.unigram_counts), (2, counting.bigram_counts), (3, counting.trigram_counts)]:
        expected = w.select(F.sum(F.greatest(F.col("w") - n + 1, F.lit(0)))).first()[0]
        assert fn(tips).agg(F.sum("n")).first()[0] == expected


def test_written_counts_match_sql(spark, sf001, tmp_dir):
    con = duck(sf001)
    for name, job, sql in [
        ("uni", text_jobs.unigram_counts, text_jobs.UNIGRAM_COUNTS_SQL),
        ("bi", text_jobs.bigram_counts, text_jobs.BIGRAM_COUNTS_SQL),
        ("tri", text_jobs.trigram_counts, text_jobs.TRIGRAM_COUNTS_SQL),
    ]:
        out = f"{tmp_dir}/{name}"
        got = rows_of(job(spark, sf001, output=out))
        assert_same(got, con.sql(sql).fetchall())
        lines = [r[0] for r in spark.read.text(out).collect()]
        keys = [ln.split("\t")[0] for ln in lines]
        assert keys == sorted(keys)


def test_tip_tokens_one_row_per_tip(spark, odd_dir):
    got = text_jobs.tip_tokens(spark, odd_dir)
    assert got.count() == got.select("tip_id").distinct().count()
