"""Streams over captured text lines, trending hashtags and the ledger behind running counts."""

import datetime as dt
import json
import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from murmur.operators import sentiment
from murmur.plans import tweet_jobs as tj
from murmur.sources.tables import SENTIMENT_LEXICON, TWEET_MESSAGES
from murmur.streaming import captures, hashtags, trends
from murmur.streaming.ledger import Ledger
from murmur.streaming.sources import message_stream
from murmur.streaming.topics import topic_snapshot
from tests.helpers import assert_same, duck, rows_of

ALL = {"availableNow": True}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_captured_feed_matches_sql(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(rows_of(tj.captured_feed_hashtags(spark, data_dir)), duck(data_dir).sql(tj.CAPTURED_FEED_HASHTAGS_SQL).fetchall())


def test_captured_lines_are_counted_once_across_restarts(spark, tmp_dir):
    lexicon = sentiment.load_lexicon(spark.createDataFrame([("good", 2.0, "word")], SENTIMENT_LEXICON))
    tags = spark.createDataFrame([("shoes", "#nike"), ("ball", "#nba")], "topic string, tag string")
    folder = Path(tmp_dir, "lines")
    folder.mkdir()
    # made-up lines
    batches = [["good #Nike  #nike,", "", "no tag"], ["#nike a#b"], ["#nike #nike", "é #nba"]]
    for i, lines in enumerate(batches):
        (folder / f"{i}.txt").write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
        found = captures.count_captured_lines(spark, str(folder), tags, lexicon, f"{tmp_dir}/out")
        seen = [token for batch in batches[:i + 1] for line in batch for token in line.split(" ") if "#" in token]
        assert dict(rows_of(found)) == Counter(seen)
    topics = {r.topic: (r.n, r.score_sum > 0) for r in topic_snapshot(spark, f"{tmp_dir}/out/topics").collect()}
    assert topics == {"shoes": (5, True), "ball": (1, False)}


def test_trending_counts_late_tweets_in_their_own_hour(spark, tmp_dir):
    def message(i, created, text):  # made-up messages
        return i, dt.datetime(2026, 11, 1), json.dumps({"text": text, "created_at": created})

    batches = [
        [message(1, "2026-11-01T10:59:59Z", "#a #A #b"), message(2, "2026-11-01T11:00:00Z", "#b #b #b\n#a")],
        [message(3, "2026-11-03T00:10:00+01:00", "#b #c, x#d #"), (4, dt.datetime(2026, 11, 1), '{"text": "#no time"}')],
        [message(5, "2026-11-01T10:00:00Z", "#b #b #b #b")]]  # days late
    for batch in batches:
        spark.createDataFrame(batch, TWEET_MESSAGES).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/in")
        trends.start_hourly_hashtag_counts(message_stream(spark, f"{tmp_dir}/in"), f"{tmp_dir}/out", f"{tmp_dir}/check",
                                           ALL).awaitTermination()
    found = sorted((r.hour_start.isoformat()[5:13], *r[1:]) for r in trends.trending(spark, f"{tmp_dir}/out").collect())
    assert found == [("11-01T10", 1, "#b", 5, 5), ("11-01T10", 2, "#a", 2, 2), ("11-02T23", 1, "#b", 1, 1), ("11-02T23", 2, "#c,", 1, 1)]


@pytest.mark.parametrize("merge", [F.sum, F.max])
def test_ledger_merges_itself_and_survives_replays(spark, tmp_dir, merge):
    ledger = Ledger(f"{tmp_dir}/ledger", hashtags.TAG_COUNTS, merge, every=3)
    assert rows_of(ledger.totals(spark)) == []
    expected = {}
    for batch_id in range(11):
        rows = [] if batch_id in (0, 4) else [("a", batch_id), (f"t{batch_id % 4}", 1)]
        for _ in range(1 + (batch_id in (2, 5, 6))):  # some batches run twice
            ledger.add(spark.createDataFrame(rows, hashtags.TAG_COUNTS), batch_id)
        for tag, n in rows:
            expected[tag] = expected.get(tag, 0) + n if merge is F.sum else max(expected.get(tag, 0), n)
        assert dict(rows_of(ledger.totals(spark))) == expected
    assert len(list(Path(tmp_dir, "ledger").glob("*/*"))) == 5


def test_a_lost_top_ten_is_rebuilt_from_all_totals(spark, tmp_dir):
    def run():
        hashtags.start_running_hashtag_counts(message_stream(spark, f"{tmp_dir}/in"), f"{tmp_dir}/out", f"{tmp_dir}/check",
                                              ALL, k=2).awaitTermination()

    def land(i, text):  # made-up messages
        rows = [(i, dt.datetime(2026, 11, 1), json.dumps({"text": text}))]
        spark.createDataFrame(rows, TWEET_MESSAGES).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/in")

    land(1, "#a #a #a #b #b")
    run()
    Path(tmp_dir, "out", "top").rename(Path(tmp_dir, "lost"))
    land(2, "#c")
    run()
    assert sorted(rows_of(hashtags.published_top(spark, f"{tmp_dir}/out"))) == [(1, "#a", 3), (2, "#b", 2)]
