"""Tweet parsing, lines, filters, hashtags, sentiment and topic matches."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from murmur.functions import text as tx
from murmur.operators import sentiment, tweets as tw
from murmur.plans import tweet_jobs as tj
from murmur.sources.tables import SENTIMENT_LEXICON, TWEET_MESSAGES
from tests.helpers import assert_same, duck, rows_of

T0 = dt.datetime(2026, 11, 1)


def _messages(spark, payloads):
    rows = [(i // 2 if dup else i, T0 + dt.timedelta(seconds=i), p) for i, (p, dup) in enumerate(payloads)]
    return spark.createDataFrame(rows, TWEET_MESSAGES)


def test_usable_and_lines(spark):
    # made-up messages: a good one, a delete notice, truncated JSON, non-string text
    msgs = _messages(spark, [
        ('{"text": "a #Nike\\r\\nb\\n", "lang": "en", "coordinates": [1.0, 2.0]}', False),
        ('{"delete": {"status": {"id": 1}}}', False),
        ('{"text": "trunc', False),
        ('{"text": 5}', False),
    ])
    usable = rows_of(tw.usable_messages(msgs).select("tweet_id", "text", "lon", "lat"))
    assert usable == [(0, "a #Nike\r\nb\n", 1.0, 2.0)]
    lines = sorted(rows_of(tw.lines(tw.distinct_tweets(msgs))))
    assert lines == [(0, 0, "a #Nike"), (0, 1, "b"), (0, 2, "")]


def test_open_and_tracked_hashtags(spark):
    rec = spark.createDataFrame([("#Nike #nike #nike, a#b",), ("#adidas #nike",)], "line string")
    got = dict(rows_of(tw.open_hashtag_counts(rec)))
    assert got == {"#nike": 2, "#Nike": 1, "#nike,": 1, "a#b": 1, "#adidas": 1}


def test_tweet_tokens_small(spark):
    df = spark.createDataFrame([("Look :) #tag, @me http://x.y/z don't co-op!",)], "t string")
    assert df.select(tx.tweet_tokens(F.col("t"))).first()[0] == \
        ["Look", ":)", "#tag", ",", "@me", "http://x.y/z", "don't", "co-op", "!"]


def test_filter_criteria(spark):
    msgs = _messages(spark, [
        ('{"text": "go #Nike", "lang": "en", "coordinates": null}', False),
        ('{"text": "plain", "lang": "en", "coordinates": [5.0, 5.0]}', False),
        ('{"text": "go #nike", "lang": "fr", "coordinates": null}', False),
    ])
    tweets = tw.distinct_tweets(msgs)
    def ids(c):
        return sorted(r[0] for r in tweets.where(c).select("tweet_id").collect())
    assert ids(tw.matches_filter(["#NIKE"], ["en"])) == [0]
    assert ids(tw.matches_filter(["#nike"], ["en"], [0, 0, 10, 10])) == [0, 1]
    assert ids(tw.matches_filter(None, None, [0, 0, 10, 10])) == [1]
    assert ids(tw.matches_filter()) == [0, 1, 2]


def _lexicon(spark):
    # made-up lexicon for the test
    rows = [("good", 2.0, "word"), ("great", 3.0, "word"), ("bad", -2.5, "word"),
            ("very", 0.3, "booster"), ("not", None, "negator")]
    return sentiment.load_lexicon(spark.createDataFrame(rows, SENTIMENT_LEXICON))


def test_sentiment_rules(spark):
    lex = _lexicon(spark)
    texts = ["good", "not good", "very good", "GREAT day", "bad but great", "just here", "good!!", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    scored = sentiment.with_sentiment(df, tx.tweet_tokens(F.col("t")), lex)
    s = {r.t: r.score for r in scored.collect()}
    assert s["good"] > 0 and s["not good"] < 0 and s["very good"] > s["good"]
    assert s["GREAT day"] > s["good"] and s["bad but great"] > 0 and s["good!!"] > s["good"]
    assert s["just here"] == 0 and s[""] == 0
    assert all(-1 <= v <= 1 for v in s.values())


def test_scores_in_range(spark, sf001):
    got = tj.tweet_sentiment_scores(spark, sf001).agg(F.min("score"), F.max("score")).first()
    assert -1 <= got[0] <= got[1] <= 1


def test_daily_distinct_within_error(spark, sf001):
    con = duck(sf001)
    exact = dict(con.sql(r"""
        WITH u AS (SELECT tweet_id, (payload ->> '$.created_at')::TIMESTAMPTZ::DATE AS day, payload ->> '$.text' AS text
                   FROM tweet_messages WHERE json_valid(payload) AND json_type(payload, '$.text') = 'VARCHAR')
        SELECT day, count(DISTINCT lower(w)) FILTER (WHERE starts_with(w, '#') AND length(w) > 1)
        FROM (SELECT day, unnest(regexp_split_to_array(text, '\s+')) AS w FROM u) GROUP BY day""").fetchall())
    for day, approx, tweets in rows_of(tj.approx_daily_distinct_hashtags(spark, sf001)):
        assert abs(approx - exact[day]) <= 0.05 * exact[day]
        assert tweets > 0


CASES = [
    (tj.tweet_lines, tj.TWEET_LINES_SQL),
    (tj.hashtag_counts_by_language, tj.HASHTAG_COUNTS_BY_LANGUAGE_SQL),
    (tj.filter_tweets, tj.FILTER_TWEETS_SQL),
    (tj.tweet_tokens, tj.TWEET_TOKENS_SQL),
    (tj.hashtag_cooccurrence, tj.HASHTAG_COOCCURRENCE_SQL),
    (tj.tweet_topic_matches, tj.TWEET_TOPIC_MATCHES_SQL),
    (tj.tweet_ingest, tj.TWEET_INGEST_SQL),
    (tj.tweet_capture, tj.TWEET_CAPTURE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(rows_of(job(spark, data_dir)), duck(data_dir).sql(sql).fetchall())


def test_topic_tags_match_without_hash_sign(spark):
    records = spark.createDataFrame([(1, ["Rain", "#Sun", "rain"]), (2, ["snow"])], "id long, tokens array<string>")
    topics = spark.createDataFrame([("weather", "rain"), ("weather", "#sun")], "topic string, tag string")
    got = sentiment.topic_matches(records, F.col("tokens"), topics, keep=["id"])
    assert rows_of(got) == [(1, "weather")] * 3
