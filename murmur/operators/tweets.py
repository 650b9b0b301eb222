"""Raw tweet messages: parsing, de-duplication, line records, filters and hashtag counts.

A message is usable when its payload parses as a JSON object whose ``text`` is a string;
invalid JSON and delete or limit notices are not. The payload is parsed once into a variant
and every field is read from that, so no message is parsed twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions import text as tx
from murmur.operators.joins import broadcast_if_small
from murmur.operators.ranking import top_k_per_group

PARSED_FIELDS = ["text", "lang", "created_at", "screen_name", "lon", "lat"]


def parse_messages(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``usable`` and the typed payload fields; the raw columns are kept."""
    v = F.try_parse_json(F.col(payload))
    parsed = messages.withColumn("_v", v)
    text_type = F.schema_of_variant(F.try_variant_get("_v", "$.text", "variant"))
    coords = F.try_variant_get("_v", "$.coordinates", "array<double>")
    return parsed.select(
        *messages.columns,
        F.coalesce(text_type == "STRING", F.lit(False)).alias("usable"),
        F.try_variant_get("_v", "$.text", "string").alias("text"),
        F.try_variant_get("_v", "$.lang", "string").alias("lang"),
        F.try_to_timestamp(F.try_variant_get("_v", "$.created_at", "string")).alias("created_at"),
        F.try_variant_get("_v", "$.user.screen_name", "string").alias("screen_name"),
        F.try_element_at(coords, F.lit(1)).alias("lon"),
        F.try_element_at(coords, F.lit(2)).alias("lat"),
    )


def usable_messages(messages: DataFrame) -> DataFrame:
    """Parsed messages whose payload is an object with a string ``text``, every delivery."""
    return parse_messages(messages).where("usable").drop("usable")


def distinct_tweets(messages: DataFrame) -> DataFrame:
    """One row per usable tweet id: its earliest arrival and that delivery's payload fields.

    Redeliveries normally repeat the payload; when they differ the earliest delivery wins, ties
    broken by payload text, so the choice is deterministic.
    """
    usable = usable_messages(messages)
    fields = F.struct(*PARSED_FIELDS)
    first_key = F.struct("received_at", "payload")
    firsts = usable.groupBy("tweet_id").agg(
        F.min("received_at").alias("received_at"), F.min_by(fields, first_key).alias("_f"))
    return firsts.select("tweet_id", "received_at", *[F.col(f"_f.{c}").alias(c) for c in PARSED_FIELDS])


def lines(tweets: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``(tweet_id, line_no, line, keep...)``: text split at CRLF, CR or LF; empty lines kept."""
    return tweets.select("tweet_id", *keep, F.posexplode(tx.text_lines(F.col("text"))).alias("line_no", "line")) \
        .select("tweet_id", F.col("line_no").cast("int"), "line", *keep)


def matches_filter(track: Sequence[str] | None = None, languages: Sequence[str] | None = None,
                   box: Sequence[float] | None = None) -> Column:
    """(a token equals a tracked term ignoring case OR the point lies in the box) AND listed lang.

    The box is (west, south, east, north), bounds inclusive. Omitted criteria are ignored.
    """
    where = []
    if track:
        terms = F.array(*[F.lit(t.lower()) for t in track])
        tokens = F.transform(tx.split_whitespace(F.col("text")), lambda t: F.lower(t))
        where.append(F.arrays_overlap(tokens, terms))
    if box:
        where.append(in_box(box))
    cond = F.lit(True)
    if where:
        cond = where[0] if len(where) == 1 else (where[0] | where[1])
    if languages:
        cond = cond & F.coalesce(F.col("lang").isin(list(languages)), F.lit(False))
    return F.coalesce(cond, F.lit(False))


def in_box(box: Sequence[float]) -> Column:
    """Whether the coordinates lie in (west, south, east, north), bounds inclusive."""
    west, south, east, north = box
    return F.coalesce(F.col("lon").between(west, east) & F.col("lat").between(south, north), F.lit(False))


def mentioning(tweets: DataFrame, terms: DataFrame) -> DataFrame:
    """The rows with a whitespace token equal to a ``tag`` of ``terms``, ignoring case; each row once.

    The terms are joined, so their number has no limit.
    """
    tokens = F.array_distinct(F.transform(tx.split_whitespace(F.col("text")), lambda t: F.lower(t)))
    numbered = tweets.withColumn("_row", F.monotonically_increasing_id())
    tagged = numbered.select("*", F.explode(tokens).alias("_token"))
    wanted = broadcast_if_small(terms.select(F.lower("tag").alias("_token")).distinct())
    return tagged.join(wanted, "_token", "left_semi").dropDuplicates(["_row"]).select(*tweets.columns)


def open_hashtag_counts(records: DataFrame, by: Sequence[str] = (), line: str = "line") -> DataFrame:
    """``(by..., tag, n)``: tokens split on single spaces that contain `#`, case kept."""
    tags = records.select(*by, F.explode(tx.open_hashtags(F.col(line))).alias("tag"))
    return tags.groupBy(*by, "tag").agg(F.count(F.lit(1)).alias("n"))


def tweet_hashtag_set(text: Column) -> Column:
    """Distinct lower-cased hashtags of a tweet by the tweet tokeniser, sorted."""
    tags = F.filter(tx.tweet_tokens(text), lambda t: t.startswith("#") & (F.length(t) > 1))
    return F.array_sort(F.array_distinct(F.transform(tags, lambda t: F.lower(t))))


def tag_pairs(tags: Column) -> Column:
    """All pairs ``a < b`` of a sorted distinct array column, as structs; bounded by one tweet's tags."""
    n = F.size(tags)
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), n - 1),
        lambda i: F.transform(F.slice(tags, i + 1, n),
                              lambda b: F.struct(F.element_at(tags, i).alias("tag_a"), b.alias("tag_b")))))
    return F.when(n >= 2, pairs)


def cooccurrence(tweets: DataFrame) -> DataFrame:
    """``(tag_a, tag_b, tweets)``: tweets mentioning both hashtags."""
    tags = tweets.select(tweet_hashtag_set(F.col("text")).alias("_tags"))
    pairs = tags.select(F.explode(tag_pairs(F.col("_tags"))).alias("p"))
    return pairs.groupBy("p.tag_a", "p.tag_b").agg(F.count(F.lit(1)).alias("tweets"))


def tag_suggestions(tweets: DataFrame, topic_tags: DataFrame, k: int = 10) -> DataFrame:
    """``(topic, rank, tag, together, overlap)``: hashtags that share most tweets with a topic's own tags.

    A tweet is on a topic when it holds one of its tags; ``together`` counts the topic's tweets with the
    hashtag, ``overlap`` is their share of all tweets that are on the topic or hold the hashtag.
    """
    own = topic_tags.select("topic", F.lower("tag").alias("tag")).distinct()
    topics = broadcast_if_small(own.groupBy("tag").agg(F.collect_set("topic").alias("topics")))
    tags = tweets.select("tweet_id", F.explode(tweet_hashtag_set(F.col("text"))).alias("tag"))
    held = tags.join(topics, "tag", "left").groupBy("tweet_id").agg(
        F.collect_list("tag").alias("tags"), F.array_distinct(F.flatten(F.collect_set("topics"))).alias("topics"))
    on_topic = held.where(F.size("topics") > 0).select("tags", F.explode("topics").alias("topic"))
    together = on_topic.select("topic", F.explode("tags").alias("tag")).groupBy("topic", "tag").agg(
        F.count(F.lit(1)).alias("together"))
    of_tag = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("_tag"))
    of_topic = on_topic.groupBy("topic").agg(F.count(F.lit(1)).alias("_topic"))
    others = together.join(own, ["topic", "tag"], "left_anti").join(of_tag, "tag").join(of_topic, "topic")
    overlap = F.col("together") / (F.col("_tag") + F.col("_topic") - F.col("together"))
    best = top_k_per_group(others.withColumn("overlap", overlap), ["topic"], [F.desc("overlap"), F.asc("tag")], k)
    return best.select("topic", F.col("rank").cast("int").alias("rank"), "tag", "together", "overlap")
