"""Batch jobs over the raw tweet feed, and tip sentiment per business.

Jobs that describe tweets count each tweet id once; the capture job forwards every delivery,
since a downstream stream job counts what it receives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions import text as tx
from murmur.operators import quality, sentiment, tweets as tw
from murmur.session import fresh_dir
from murmur.sources.files import sorted_text_sink
from murmur.sources.tables import read_table
from murmur.streaming import captures


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweet_messages")


def _distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return tw.distinct_tweets(_messages(spark, data_dir))


def tweet_ingest(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed, de-duplicated tweets; malformed messages and notices go to quarantine raw."""
    messages = _messages(spark, data_dir)
    parsed = tw.parse_messages(messages)
    bad = parsed.where(~F.col("usable")).select(
        *messages.columns,
        F.when(F.try_parse_json("payload").isNull(), F.lit("invalid json"))
        .otherwise(F.lit("no text: notice")).alias("reason"))
    clean = tw.distinct_tweets(messages).select(
        "tweet_id", "received_at", "created_at", "lang", "screen_name", "lon", "lat", "text")
    return quality.write_split(spark, clean, bad, output or fresh_dir(spark, "tweet_ingest"))


def tweet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line records of every distinct tweet."""
    return tw.lines(_distinct(spark, data_dir))


def filter_tweets(spark: SparkSession, data_dir: str, track: Sequence[str] | None = None,
                  languages: Sequence[str] | None = None,
                  box: Sequence[float] | None = None) -> DataFrame:
    """Distinct tweets selected by tracked term, language and bounding box."""
    picked = _distinct(spark, data_dir).where(tw.matches_filter(track, languages, box))
    return picked.select("tweet_id", "lang", "lon", "lat", "text")


def tracked_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ``tag`` of the watched and topic tag tables."""
    return (read_table(spark, data_dir, "watch_tags").select("tag")
            .unionByName(read_table(spark, data_dir, "topic_tags").select("tag")).distinct())


def tweet_capture(spark: SparkSession, data_dir: str, track: Sequence[str] | None = None,
                  languages: Sequence[str] | None = ("en",), box: Sequence[float] | None = None,
                  output: str | None = None) -> DataFrame:
    """Select raw deliveries and forward their text lines, in arrival order, as text files.

    Without ``track`` the watched and topic tags are tracked.
    """
    usable = tw.usable_messages(_messages(spark, data_dir))
    if track is not None:
        picked = usable.where(tw.matches_filter(track, languages, box))
    else:
        spoken = usable.where(tw.matches_filter(languages=languages))
        inside = tw.in_box(box) if box else F.lit(False)
        picked = tw.mentioning(spoken.where(~inside), tracked_terms(spark, data_dir))
        if box:
            picked = picked.unionByName(spoken.where(inside))
    out = tw.lines(picked, keep=["received_at"])
    sorted_text_sink(out, output or fresh_dir(spark, "tweet_capture"), F.col("line"),
                     ["received_at", "tweet_id", "line_no"])
    return out.select("tweet_id", "line_no", "line")


def captured_feed_hashtags(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Capture the tracked part of the feed as text, then count hashtags and score topics from that text."""
    out = output or fresh_dir(spark, "captured_feed")
    tweet_capture(spark, data_dir, output=f"{out}/lines")
    lexicon = sentiment.load_lexicon(read_table(spark, data_dir, "sentiment_lexicon"))
    return captures.count_captured_lines(spark, f"{out}/lines", read_table(spark, data_dir, "topic_tags"), lexicon, out)


def tweet_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every distinct tweet: links, emoticons, hashtags, handles, words, symbols."""
    return _distinct(spark, data_dir).select("tweet_id", tx.tweet_tokens(F.col("text")).alias("tokens"))


def record_scores(records: DataFrame, lexicon: sentiment.Lexicon, line: str = "line") -> DataFrame:
    """Records with a compound ``score`` from the tweet tokens of ``line``."""
    return sentiment.with_sentiment(records, tx.tweet_tokens(F.col(line)), lexicon)


def tweet_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound sentiment score in [-1, 1] of every line record of every distinct tweet."""
    lex = sentiment.load_lexicon(read_table(spark, data_dir, "sentiment_lexicon"))
    return record_scores(tw.lines(_distinct(spark, data_dir)), lex)


def tweet_topic_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record and topic, the number of tokens equal to one of the topic's tags."""
    records = tw.lines(_distinct(spark, data_dir))
    hits = sentiment.topic_matches(records, tx.tweet_tokens(F.col("line")),
                                   read_table(spark, data_dir, "topic_tags"), keep=["tweet_id", "line_no"])
    return hits.groupBy("tweet_id", "line_no", "topic").agg(F.count(F.lit(1)).alias("matches"))


def topic_daily_sentiment(spark: SparkSession, data_dir: str, scores: DataFrame | None = None) -> DataFrame:
    """Number of tweets and mean sentiment per topic and day; ``scores`` ``(tweet_id, score)`` replaces the default."""
    dated = tw.usable_messages(_messages(spark, data_dir)).where("created_at IS NOT NULL")
    first = F.min_by(F.struct("created_at", "text"), F.struct("received_at", "payload")).alias("first")
    tweets = dated.groupBy("tweet_id").agg(first).select(
        "tweet_id", "first.created_at", tx.tweet_tokens(F.col("first.text")).alias("tokens"))
    return sentiment.topics_by_day(tweets, read_table(spark, data_dir, "sentiment_lexicon"),
                                   read_table(spark, data_dir, "topic_tags"), scores)


def topic_tag_suggestions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """New hashtags for each tracked topic: the ``k`` that share most tweets with the topic's own tags."""
    return tw.tag_suggestions(_distinct(spark, data_dir), read_table(spark, data_dir, "topic_tags"), k)


def hashtag_counts_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open hashtag occurrences per tweet language (null language is its own group)."""
    return tw.open_hashtag_counts(tw.lines(_distinct(spark, data_dir), keep=["lang"]), by=["lang"])


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets mentioning each pair of hashtags together (case folded)."""
    return tw.cooccurrence(_distinct(spark, data_dir))


def approx_daily_distinct_hashtags(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per creation day: a HyperLogLog++ estimate of distinct hashtags and the exact tweet count."""
    usable = tw.usable_messages(_messages(spark, data_dir)).where(F.col("created_at").isNotNull())
    day = F.to_date("created_at").alias("day")
    # Counted apart: one aggregation would keep a sketch for every tweet.
    tweets = usable.select(day, "tweet_id").groupBy("day").agg(F.countDistinct("tweet_id").alias("tweets"))
    tags = (usable.select(day, F.explode(tx.word_hashtags(F.col("text"))).alias("tag"))
            .groupBy("day").agg(F.approx_count_distinct("tag", rsd).alias("distinct_tags")))
    return tweets.join(tags, "day", "left").select(
        "day", F.coalesce("distinct_tags", F.lit(0)).alias("distinct_tags"), "tweets")


def business_tip_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean lexicon sentiment of each business's distinct, non-empty tips."""
    lex = sentiment.load_lexicon(read_table(spark, data_dir, "sentiment_lexicon"))
    tips = (read_table(spark, data_dir, "tips").where(F.col("text").isNotNull() & (F.col("text") != ""))
            .select("tip_id", "business_id", "text").dropDuplicates(["tip_id"]))
    scored = sentiment.with_sentiment(tips, tx.tweet_tokens(F.col("text")), lex)
    return scored.groupBy("business_id").agg(F.count(F.lit(1)).alias("tips"), F.avg("score").alias("avg_score"))


# Reference SQL (DuckDB) over views named after the tables.
_USABLE = "json_valid(payload) AND json_type(payload, '$.text') = 'VARCHAR'"
_DISTINCT = f"""
d AS (SELECT tweet_id, min(received_at) AS received_at, first(payload ORDER BY received_at, payload) AS payload
      FROM tweet_messages WHERE {_USABLE} GROUP BY tweet_id),
t AS (SELECT tweet_id, received_at, payload ->> '$.text' AS text, payload ->> '$.lang' AS lang,
             (payload -> '$.coordinates' ->> 0)::DOUBLE AS lon, (payload -> '$.coordinates' ->> 1)::DOUBLE AS lat
      FROM d)
"""
_LINES = _DISTINCT + r""",
l AS (SELECT tweet_id, lang, unnest(regexp_split_to_array(text, '\r\n|\r|\n')) AS line,
             unnest(range(len(regexp_split_to_array(text, '\r\n|\r|\n'))))::INT AS line_no FROM t)
"""

TWEET_LINES_SQL = "WITH " + _LINES + "SELECT tweet_id, line_no, line FROM l"

HASHTAG_COUNTS_BY_LANGUAGE_SQL = "WITH " + _LINES + """,
h AS (SELECT lang, unnest(string_split(line, ' ')) AS tag FROM l)
SELECT lang, tag, count(*)::BIGINT AS n FROM h WHERE contains(tag, '#') GROUP BY lang, tag
"""

FILTER_TWEETS_SQL = "WITH " + _DISTINCT + "SELECT tweet_id, lang, lon, lat, text FROM t"

# The tweet tokeniser in RE2 syntax: Java's Unicode word class spelled out, and Unicode
# white space excluded from \S explicitly.
_W = r"[\p{L}\p{Nl}\p{Mn}\p{Me}\p{Mc}\p{Nd}\p{Pc}\x{200c}\x{200d}]"
_NS = r"[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
DUCK_TWEET_TOKEN = rf"https?://{_NS}+|[:;=]-?[()DPp]|[#@]{_W}+|{_W}+(?:['-]{_W}+)*|{_NS}".replace("'", "''")

TWEET_TOKENS_SQL = "WITH " + _DISTINCT + f"""
SELECT tweet_id, regexp_extract_all(text, '{DUCK_TWEET_TOKEN}') AS tokens FROM t
"""

HASHTAG_COOCCURRENCE_SQL = "WITH " + _DISTINCT + f""",
h AS (SELECT tweet_id, list_distinct(list_transform(list_filter(regexp_extract_all(text, '{DUCK_TWEET_TOKEN}'),
          lambda x: starts_with(x, '#') AND length(x) > 1), lambda x: lower(x))) AS tags FROM t),
e AS (SELECT tweet_id, unnest(tags) AS tag FROM h)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*)::BIGINT AS tweets
FROM e a JOIN e b ON a.tweet_id = b.tweet_id AND a.tag < b.tag GROUP BY a.tag, b.tag
"""

TWEET_TOPIC_MATCHES_SQL = "WITH " + _LINES + f""",
k AS (SELECT tweet_id, line_no, unnest(regexp_extract_all(line, '{DUCK_TWEET_TOKEN}')) AS tok FROM l)
SELECT tweet_id, line_no, topic, count(*)::BIGINT AS matches
FROM k JOIN topic_tags ON lower(k.tok) = topic_tags.tag GROUP BY tweet_id, line_no, topic
"""

TWEET_INGEST_SQL = "WITH " + _DISTINCT.replace(
    "(payload -> '$.coordinates' ->> 1)::DOUBLE AS lat",
    "(payload -> '$.coordinates' ->> 1)::DOUBLE AS lat, "
    "TRY_CAST(payload ->> '$.created_at' AS TIMESTAMPTZ)::TIMESTAMP AS created_at, "
    "payload -> '$.user' ->> '$.screen_name' AS screen_name") + """
SELECT tweet_id, received_at, created_at, lang, screen_name, lon, lat, text FROM t
"""

TWEET_CAPTURE_SQL = r"""
WITH u AS (SELECT tweet_id, received_at, payload ->> '$.text' AS text, payload ->> '$.lang' AS lang
           FROM tweet_messages WHERE json_valid(payload) AND json_type(payload, '$.text') = 'VARCHAR'),
terms AS (SELECT tag FROM watch_tags UNION SELECT tag FROM topic_tags),
s AS (SELECT * FROM u WHERE lang = 'en' AND EXISTS (
        SELECT 1 FROM (SELECT unnest(regexp_split_to_array(text,
            '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS w)
        WHERE lower(w) IN (SELECT tag FROM terms)))
SELECT tweet_id, unnest(range(len(regexp_split_to_array(text, '\r\n|\r|\n'))))::INT AS line_no,
       unnest(regexp_split_to_array(text, '\r\n|\r|\n')) AS line FROM s
"""

CAPTURED_FEED_HASHTAGS_SQL = f"""
WITH c AS ({TWEET_CAPTURE_SQL}),
h AS (SELECT unnest(string_split(line, ' ')) AS tag FROM c)
SELECT tag, count(*)::BIGINT AS n FROM h WHERE contains(tag, '#') GROUP BY tag
"""

TOPIC_DAILY_SENTIMENT_SQL = f"""
WITH u AS (SELECT tweet_id, received_at, payload, payload ->> '$.text' AS text,
                  TRY_CAST(payload ->> '$.created_at' AS TIMESTAMPTZ)::TIMESTAMP AS created_at
           FROM tweet_messages WHERE json_valid(payload) AND json_type(payload, '$.text') = 'VARCHAR'),
t AS (SELECT * FROM u WHERE created_at IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY received_at, payload) = 1),
k AS (SELECT tweet_id, created_at::DATE AS day, lower(unnest(regexp_extract_all(text, '{DUCK_TWEET_TOKEN}'))) AS token FROM t),
s AS (SELECT tweet_id, sign(sum(coalesce(sign(valence), 0))) AS score
      FROM k LEFT JOIN (SELECT * FROM sentiment_lexicon WHERE kind = 'word') USING (token) GROUP BY tweet_id),
m AS (SELECT DISTINCT tweet_id, day, topic FROM k JOIN topic_tags ON tag = token)
SELECT day, topic, count(*)::BIGINT AS tweets, avg(score)::DOUBLE AS score FROM m JOIN s USING (tweet_id) GROUP BY day, topic
"""

TOPIC_TAG_SUGGESTIONS_SQL = "WITH " + _DISTINCT + f""",
h AS (SELECT DISTINCT tweet_id, lower(unnest(regexp_extract_all(text, '{DUCK_TWEET_TOKEN}'))) AS tag FROM t),
g AS (SELECT * FROM h WHERE starts_with(tag, '#') AND length(tag) > 1),
o AS (SELECT DISTINCT topic, lower(tag) AS tag FROM topic_tags),
m AS (SELECT DISTINCT tweet_id, topic FROM g JOIN o USING (tag)),
b AS (SELECT topic, tag, count(*)::BIGINT AS together FROM m JOIN g USING (tweet_id)
      WHERE (topic, tag) NOT IN (SELECT (topic, tag) FROM o) GROUP BY topic, tag),
r AS (SELECT topic, tag, together, together / ((SELECT count(*) FROM m WHERE m.topic = b.topic)
             + (SELECT count(*) FROM g WHERE g.tag = b.tag) - together) AS overlap FROM b)
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY overlap DESC, tag)::INT AS rank, tag, together, overlap
FROM r QUALIFY rank <= 10
"""
