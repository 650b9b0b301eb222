"""Lexicon sentiment scores and topic matching of tokenised records.

The scorer follows the rule-based approach of Hutto and Gilbert (2014): token valences from a
lexicon, shifted by preceding booster words, flipped by a negator within three tokens, raised
for shouted (all-caps) words and exclamation marks, weighted around the first ``but``, then
normalised to [-1, 1] by ``s / sqrt(s^2 + alpha)``. It is a column expression over the token
array, so it runs inside the JVM on batches and streams alike. Constants are parameters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.operators.joins import broadcast_if_small

# Default heuristic constants of the scorer.
ALPHA = 15.0
EXCLAMATION_STEP = 0.292
EXCLAMATION_MAX = 4
CAPS_STEP = 0.733
NEGATION_SCALE = -0.74
BEFORE_BUT = 0.5
AFTER_BUT = 1.5
BOOSTER_DECAY = (1.0, 0.95, 0.9)

MAX_LEXICON_ROWS = 200_000


@dataclass(frozen=True)
class Lexicon:
    words: dict[str, float]
    boosters: dict[str, float]
    negators: tuple[str, ...]


def load_lexicon(lexicon: DataFrame, max_rows: int = MAX_LEXICON_ROWS) -> Lexicon:
    """Bring a ``(token, valence, kind)`` table to the driver after checking its size.

    The lexicon is a reference table; the check keeps the literal maps the scorer embeds
    bounded no matter how large the scored data is.
    """
    n = lexicon.count()
    if n > max_rows:
        raise ValueError(f"lexicon has {n} rows, more than {max_rows}")
    words, boosters, negators = {}, {}, []
    for row in lexicon.select("token", "valence", "kind").collect():
        if row.kind == "word" and row.valence is not None:
            words[row.token] = float(row.valence)
        elif row.kind == "booster" and row.valence is not None:
            boosters[row.token] = float(row.valence)
        elif row.kind == "negator":
            negators.append(row.token)
    return Lexicon(words, boosters, tuple(negators))


def _map(d: dict[str, float]) -> Column:
    if not d:
        return F.create_map().cast("map<string,double>")
    return F.create_map(*[x for k, v in sorted(d.items()) for x in (F.lit(k), F.lit(v))])


def _position_terms(tokens: Column, info: Column) -> Column:
    """Per position: ``p`` (valence with boosters and negation), ``q`` (the capitals bonus with
    the same sign and negation) and whether the token is ``but``.

    Only the token's own facts and the three before it are read, so the pass is linear.
    """
    n = F.size(tokens)

    def before(i: Column, j: int, field: str) -> Column:
        return F.when(i - j >= 1, F.element_at(info, i - j)[field])

    def at(i: Column) -> Column:
        here = F.element_at(info, i)
        v = here["val"]
        lift = sum((F.coalesce(before(i, j, "boost"), F.lit(0.0)) * d
                    for j, d in enumerate(BOOSTER_DECAY, start=1)), F.lit(0.0))
        negated = F.coalesce(before(i, 1, "neg") | before(i, 2, "neg") | before(i, 3, "neg"), F.lit(False))
        scale = F.when(negated, F.lit(NEGATION_SCALE)).otherwise(F.lit(1.0))
        caps = F.when(here["caps"], F.lit(CAPS_STEP)).otherwise(F.lit(0.0))
        return F.struct(F.coalesce((v + F.signum(v) * lift) * scale, F.lit(0.0)).alias("p"),
                        F.coalesce(F.signum(v) * caps * scale, F.lit(0.0)).alias("q"),
                        here["but"].alias("but"))

    empty = F.array().cast("array<struct<p:double,q:double,but:boolean>>")
    return F.when(n > 0, F.transform(F.sequence(F.lit(1), n), at)).otherwise(empty)


def _sums(terms: Column) -> Column:
    """Sums of ``p`` and ``q`` before and after the first ``but``, and whether there was one."""
    zero = F.struct(F.lit(0.0).alias("pb"), F.lit(0.0).alias("pa"), F.lit(0.0).alias("qb"),
                    F.lit(0.0).alias("qa"), F.lit(False).alias("seen"))

    def step(acc: Column, x: Column) -> Column:
        seen = acc["seen"]
        return F.struct(
            (acc["pb"] + F.when(seen, F.lit(0.0)).otherwise(x["p"])).alias("pb"),
            (acc["pa"] + F.when(seen, x["p"]).otherwise(F.lit(0.0))).alias("pa"),
            (acc["qb"] + F.when(seen, F.lit(0.0)).otherwise(x["q"])).alias("qb"),
            (acc["qa"] + F.when(seen, x["q"]).otherwise(F.lit(0.0))).alias("qa"),
            (seen | x["but"]).alias("seen"))

    return F.aggregate(terms, zero, step)


def with_sentiment(df: DataFrame, tokens: Column, lex: Lexicon, out: str = "score",
                   alpha: float = ALPHA) -> DataFrame:
    """``df`` with a compound score in [-1, 1] from the ``tokens`` array, rounded to four places.

    Three linear passes over the tokens, each materialised as a column so that no lambda
    re-evaluates a whole-record expression: per-token lexicon facts (hashed ``IN`` tests, the
    literal maps read only on a hit), per-position terms, then their sums around the first
    ``but``. Capitals count only when the record also has lower-case text.
    """
    words, boosts = _map(lex.words), _map(lex.boosters)
    word_set, boost_set, negators = list(lex.words), list(lex.boosters), list(lex.negators)

    def facts(t: Column) -> Column:
        low = F.lower(t)
        return F.struct(
            F.when(low.isin(word_set), F.element_at(words, low)).alias("val"),
            F.when(low.isin(boost_set), F.element_at(boosts, low)).otherwise(F.lit(0.0)).alias("boost"),
            low.isin(negators).alias("neg"),
            ((t == F.upper(t)) & (t != low)).alias("caps"),
            (low == "but").alias("but"))

    staged = df.withColumn("_tok", tokens).withColumn("_info", F.transform("_tok", facts))
    staged = staged.withColumn("_sums", _sums(_position_terms(F.col("_tok"), F.col("_info"))))
    shouting = (F.exists("_info", lambda x: x["caps"]) & F.exists("_tok", lambda t: t != F.upper(t))).cast("double")
    plain = F.when(F.col("_sums.seen"), F.col("_sums.pb") * BEFORE_BUT + F.col("_sums.pa") * AFTER_BUT) \
        .otherwise(F.col("_sums.pb"))
    capped = F.when(F.col("_sums.seen"), F.col("_sums.qb") * BEFORE_BUT + F.col("_sums.qa") * AFTER_BUT) \
        .otherwise(F.col("_sums.qb"))
    staged = staged.withColumn("_total", plain + shouting * capped)
    bangs = F.least(F.size(F.filter("_tok", lambda t: t == "!")), F.lit(EXCLAMATION_MAX))
    total = F.col("_total") + F.signum(F.col("_total")) * bangs * EXCLAMATION_STEP
    score = F.round(total / F.sqrt(total * total + alpha), 4)
    return staged.withColumn(out, score).drop("_tok", "_info", "_sums", "_total")


def topic_matches(records: DataFrame, tokens: Column, topic_tags: DataFrame,
                  keep: list[str] | None = None) -> DataFrame:
    """``(keep..., topic)``: one row per token equal (lower-cased) to a tag of a topic.

    The topic table is a reference table, broadcast after a size check.
    """
    keep = keep or []
    topics = broadcast_if_small(topic_tags.select("topic", "tag"))
    exploded = records.select(*keep, F.explode(F.transform(tokens, lambda t: F.lower(t))).alias("tag"))
    return exploded.join(topics, "tag").select(*keep, "topic")


def token_meanings(lexicon: DataFrame, topic_tags: DataFrame) -> DataFrame:
    """``(token, side, topics)``: whether a lexicon word is good (1) or bad (-1), and the topics a tag belongs to."""
    words = lexicon.where("kind = 'word' AND valence IS NOT NULL").select(
        "token", F.signum("valence").alias("side"), F.lit(None).cast("string").alias("topic"))
    tags = topic_tags.select(F.col("tag").alias("token"), F.lit(None).cast("double").alias("side"), "topic")
    return words.unionByName(tags).groupBy("token").agg(F.max("side").alias("side"), F.collect_set("topic").alias("topics"))


def topics_by_day(tweets: DataFrame, lexicon: DataFrame, topic_tags: DataFrame, scores: DataFrame | None = None) -> DataFrame:
    """``(day, topic, tweets, score)`` from ``(tweet_id, created_at, tokens)``, one row per tweet; days are UTC.

    A tweet counts once for each topic that it has a tag of. Its score is 1, -1 or 0, as it has more good, more
    bad, or as many words of both kinds. ``scores`` ``(tweet_id, score)`` replaces that; tweets it leaves out
    count as tweets but not in the mean. Words and tags are joined, so neither table has a largest size.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    tokens = tweets.select("tweet_id", day.alias("day"), F.explode(F.transform("tokens", lambda t: F.lower(t))).alias("token"))
    known = tokens.join(broadcast_if_small(token_meanings(lexicon, topic_tags)), "token").groupBy("tweet_id", "day").agg(
        F.signum(F.coalesce(F.sum("side"), F.lit(0.0))).alias("score"),
        F.array_distinct(F.flatten(F.collect_set("topics"))).alias("topics"))
    found = known.select("tweet_id", "day", "score", F.explode("topics").alias("topic"))
    if scores is not None:
        found = found.drop("score").join(scores.select("tweet_id", "score"), "tweet_id", "left")
    return found.groupBy("day", "topic").agg(F.count(F.lit(1)).alias("tweets"), F.avg("score").alias("score"))
