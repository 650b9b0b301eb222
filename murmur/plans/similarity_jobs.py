"""Community (subreddit) profiles from forum comments: TF-IDF words and similar communities.

A community's document is all its non-null comment bodies. Communities whose cleaned length
is below ``min_length`` are dropped; the vocabulary, document frequencies and ``n`` come from
the kept ones. The per-community term counts are computed once per job and every later step
(vocabulary, weights, norms, similarities) works on that long table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.operators import clustering, quality
from murmur.operators import tfidf as tv
from murmur.operators.joins import broadcast_if_small
from murmur.operators.quantiles import quantiles
from murmur.operators.ranking import global_rank, top_k_per_group
from murmur.operators.shifts import monthly_shift
from murmur.session import fresh_dir, work_dir
from murmur.sources.files import jsonl_scan, table_name_for, table_sink
from murmur.sources.tables import COMMENTS, read_table, table_path

GROUP = "subreddit"
DEFAULT_CUT = "2026-05-01 00:00:00"


@dataclass
class Profiles:
    """The fitted pieces of one run: kept groups, their count, counts, vocabulary, weights."""

    lengths: DataFrame
    kept: DataFrame
    n: int
    tf: DataFrame
    vocab: DataFrame
    weights: DataFrame
    normalized: DataFrame


def fit_profiles(comments: DataFrame, min_length: int = 50000, vocab_size: int = 20000,
                 min_df: float = 1.0) -> Profiles:
    """Fit the whole TF-IDF model on ``(subreddit, body)`` rows."""
    work_dir(comments.sparkSession)
    docs = comments.select(GROUP, "body").where(F.col("body").isNotNull())
    lengths = tv.group_lengths(docs, GROUP, "body", min_length).checkpoint()
    kept = lengths.where("kept").select(GROUP)
    n = kept.count()
    tf = tv.term_counts(docs, GROUP, "body").join(kept, GROUP, "left_semi")
    vocab = tv.vocabulary(tf, GROUP, n, vocab_size, min_df)
    tf_vocab = tf.join(F.broadcast(vocab.select("term")), "term", "left_semi")
    weights = tv.tfidf(tf_vocab, vocab, n)
    normalized = tv.l2_normalize(weights, GROUP)
    return Profiles(lengths, kept, n, tf_vocab, vocab, weights, normalized)


def _comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comments")


def _fit(spark: SparkSession, data_dir: str, min_length: int, vocab_size: int = 20000,
         min_df: float = 1.0) -> Profiles:
    return fit_profiles(_comments(spark, data_dir), min_length, vocab_size, min_df)


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each community's non-null bodies joined with one space, oldest first.

    The concatenation is a single value per community, so it is meant for output; the model
    itself never builds it, because lengths and term counts add up per comment.
    """
    rows = _comments(spark, data_dir).where(F.col("body").isNotNull())
    parts = rows.groupBy(GROUP).agg(
        F.array_sort(F.collect_list(F.struct("created_utc", "comment_id", "body"))).alias("_p"),
        F.count(F.lit(1)).alias("comments"))
    return parts.select(GROUP, F.array_join(F.transform("_p", lambda x: x["body"]), " ").alias("body"),
                        "comments")


def group_clean_lengths(spark: SparkSession, data_dir: str, min_length: int = 50000) -> DataFrame:
    """Cleaned document length of every community and whether it is kept."""
    docs = _comments(spark, data_dir).select(GROUP, "body")
    return tv.group_lengths(docs, GROUP, "body", min_length)


def comment_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, stop-word-free terms of every distinct comment, in order."""
    rows = _comments(spark, data_dir).select("comment_id", GROUP, "body").dropDuplicates(["comment_id"])
    terms = F.coalesce(tv.clean_terms(F.col("body")), F.array().cast("array<string>"))
    return rows.select("comment_id", GROUP, terms.alias("terms"))


def subreddit_vocabulary(spark: SparkSession, data_dir: str, min_length: int = 50000,
                         vocab_size: int = 20000, min_df: float = 1.0) -> DataFrame:
    """The vocabulary: top terms by count over kept communities, with df and rank."""
    return _fit(spark, data_dir, min_length, vocab_size, min_df).vocab


def subreddit_term_frequencies(spark: SparkSession, data_dir: str, min_length: int = 50000,
                               vocab_size: int = 20000, min_df: float = 1.0) -> DataFrame:
    """Raw counts of vocabulary terms per kept community."""
    return _fit(spark, data_dir, min_length, vocab_size, min_df).tf.select(GROUP, "term", "tf")


def subreddit_tfidf(spark: SparkSession, data_dir: str, min_length: int = 50000,
                    vocab_size: int = 20000, min_df: float = 1.0) -> DataFrame:
    """TF-IDF weight of every vocabulary term in every kept community (positive only)."""
    w = _fit(spark, data_dir, min_length, vocab_size, min_df).weights
    return w.where(F.col("weight") > 0).select(GROUP, "term", "tf", "weight")


def subreddit_tfidf_normalized(spark: SparkSession, data_dir: str, min_length: int = 50000,
                               vocab_size: int = 20000, min_df: float = 1.0) -> DataFrame:
    """Unit-length TF-IDF vectors of the kept communities."""
    return _fit(spark, data_dir, min_length, vocab_size, min_df).normalized


def _index(kept: DataFrame) -> DataFrame:
    ranked = global_rank(kept, [F.asc(GROUP)], rank="_r")
    return ranked.select(GROUP, (F.col("_r") - 1).cast("bigint").alias("index"))


def subreddit_index(spark: SparkSession, data_dir: str, min_length: int = 50000) -> DataFrame:
    """0-based position of each kept community among kept names in binary order."""
    docs = _comments(spark, data_dir).select(GROUP, "body")
    kept = tv.group_lengths(docs, GROUP, "body", min_length).where("kept").select(GROUP)
    return _index(kept)


def subreddit_cosine_similarity(spark: SparkSession, data_dir: str, min_length: int = 50000) -> DataFrame:
    """Exact cosine of every ordered pair of different kept communities, cosine > 0."""
    return tv.cosine_similarity(_fit(spark, data_dir, min_length).normalized, GROUP)


def subreddit_dot_products(spark: SparkSession, data_dir: str, min_length: int = 50000) -> DataFrame:
    """Sparse product of the community-by-term TF-IDF matrix with its transpose."""
    return tv.dot_products(_fit(spark, data_dir, min_length).weights, GROUP)


def subreddit_top_terms(spark: SparkSession, data_dir: str, min_length: int = 50000, k: int = 10) -> DataFrame:
    """The ``k`` highest-weighted terms of every kept community."""
    return tv.top_terms(_fit(spark, data_dir, min_length).weights, GROUP, k)


def subreddit_neighbors(spark: SparkSession, data_dir: str, min_length: int = 50000, k: int = 10) -> DataFrame:
    """The ``k`` most similar other communities of every kept community."""
    p = _fit(spark, data_dir, min_length)
    return tv.top_neighbors(tv.cosine_similarity(p.normalized, GROUP), GROUP, k=k)


def approx_subreddit_neighbors(spark: SparkSession, data_dir: str, min_length: int = 50000,
                               k: int = 10, residual: float = 0.009, least: float = 0.05) -> DataFrame:
    """Top-``k`` similar communities without comparing all pairs.

    Finds every neighbour with a cosine of at least ``least``, and scores only pairs that may reach
    it, from pruned unit vectors: each cosine is within ``2 * residual``.
    """
    p = _fit(spark, data_dir, min_length)
    vectors = p.normalized.checkpoint()
    pairs = tv.likely_pairs(vectors, GROUP, least)
    cosines = tv.cosines_of_pairs(pairs, tv.pruned_vectors(vectors, GROUP, residual), GROUP)
    return tv.top_neighbors(cosines, GROUP, k=k)


def subreddit_similarity_rows(spark: SparkSession, data_dir: str, min_length: int = 50000) -> DataFrame:
    """Each kept community with all others of positive cosine, sorted by name, and the values."""
    p = _fit(spark, data_dir, min_length)
    cos = tv.cosine_similarity(p.normalized, GROUP)
    rows = cos.groupBy(GROUP).agg(F.array_sort(F.collect_list(F.struct("other", "cosine"))).alias("_s"))
    out = _index(p.kept).join(rows, GROUP, "left")
    empty_s = F.array().cast("array<string>")
    empty_d = F.array().cast("array<double>")
    return out.select(GROUP, "index",
                      F.coalesce(F.col("_s.other"), empty_s).alias("others"),
                      F.coalesce(F.col("_s.cosine"), empty_d).alias("cosines"))


def profiles_table(p: Profiles, k_words: int = 10, k_similar: int = 10) -> DataFrame:
    """One row per kept community: index, top words and weights, neighbours and cosines."""
    words = (tv.top_terms(p.weights, GROUP, k_words)
             .groupBy(GROUP).agg(F.array_sort(F.collect_list(F.struct("rank", "term", "weight"))).alias("_w")))
    near = (tv.top_neighbors(tv.cosine_similarity(p.normalized, GROUP), GROUP, k=k_similar)
            .groupBy(GROUP).agg(F.array_sort(F.collect_list(F.struct("rank", "other", "cosine"))).alias("_n")))
    out = _index(p.kept).join(words, GROUP, "left").join(near, GROUP, "left")
    es, ed = F.array().cast("array<string>"), F.array().cast("array<double>")
    return out.select(
        GROUP, "index",
        F.coalesce(F.col("_w.term"), es).alias("top_words"),
        F.coalesce(F.col("_w.weight"), ed).alias("top_weights"),
        F.coalesce(F.col("_n.other"), es).alias("neighbors"),
        F.coalesce(F.col("_n.cosine"), ed).alias("neighbor_cosines"))


def _write_profiles(spark: SparkSession, table: DataFrame, input_path: str, location: str | None) -> DataFrame:
    name = table_name_for(input_path)
    table_sink(table, name, location or fresh_dir(spark, f"table-{name}"))
    return spark.table(name)


def subreddit_profiles(spark: SparkSession, data_dir: str, min_length: int = 50000,
                       vocab_size: int = 20000, min_df: float = 1.0, k_words: int = 10,
                       k_similar: int = 10, location: str | None = None) -> DataFrame:
    """The full profile job over the comments table; overwrites the table named after it."""
    p = _fit(spark, data_dir, min_length, vocab_size, min_df)
    return _write_profiles(spark, profiles_table(p, k_words, k_similar),
                           table_path(data_dir, "comments"), location)


def subreddit_profiles_from_jsonl(spark: SparkSession, path: str, min_length: int = 50000,
                                  vocab_size: int = 20000, min_df: float = 1.0, k_words: int = 10,
                                  k_similar: int = 10, location: str | None = None) -> DataFrame:
    """The profile job over a JSON-lines comment dump read with the declared schema."""
    p = fit_profiles(jsonl_scan(spark, path, COMMENTS), min_length, vocab_size, min_df)
    return _write_profiles(spark, profiles_table(p, k_words, k_similar), path, location)


def tfidf_fit_then_apply(spark: SparkSession, data_dir: str, cut: str = DEFAULT_CUT,
                         min_length: int = 50000, vocab_size: int = 20000) -> DataFrame:
    """Weights of later communities under the model fitted on earlier comments."""
    comments = _comments(spark, data_dir)
    before = F.col("created_utc") < F.to_timestamp(F.lit(cut))
    p = fit_profiles(comments.where(before), min_length, vocab_size)
    later = comments.where(~before).select(GROUP, "body").where(F.col("body").isNotNull())
    tf = tv.term_counts(later, GROUP, "body").join(F.broadcast(p.vocab.select("term")), "term", "left_semi")
    w = tv.tfidf(tf, p.vocab, p.n)
    return w.where(F.col("weight") > 0).select(GROUP, "term", "tf", "weight")


def comment_nearest_subreddit(spark: SparkSession, data_dir: str, cut: str = DEFAULT_CUT,
                              min_length: int = 50000, vocab_size: int = 20000) -> DataFrame:
    """Assign each later comment to the earlier-fitted community profile it resembles most."""
    path = fresh_dir(spark, "nearest")
    comments = _comments(spark, data_dir)
    before = F.col("created_utc") < F.to_timestamp(F.lit(cut))
    p = fit_profiles(comments.where(before), min_length, vocab_size)
    tests = (comments.where(~before & F.col("body").isNotNull())
             .select("comment_id", F.col(GROUP).alias("actual"), "body").dropDuplicates(["comment_id"]))
    tf = (tv.term_counts(tests.select("comment_id", "body"), "comment_id", "body")
          .join(F.broadcast(p.vocab.select("term")), "term", "left_semi"))
    terms = F.broadcast(p.vocab.select("term", (F.col("rank") - 1).cast("int").alias("number")))
    vec = tv.l2_normalize(tv.tfidf(tf, p.vocab, p.n), "comment_id").join(terms, "term")
    vec.select(F.col("comment_id").alias("id"), F.col("number").alias("term"), "weight").write.parquet(f"{path}/vectors")
    (p.normalized.join(terms, "term").select(F.col(GROUP).alias("group"), F.col("number").alias("term"), "weight")
     .write.parquet(f"{path}/profiles"))
    best = (tv.nearest_groups(spark.read.parquet(f"{path}/vectors"), spark.read.parquet(f"{path}/profiles"))
            .select(F.col("id").alias("comment_id"), F.col("group").alias("predicted"), "cosine"))
    out = tests.select("comment_id", "actual").join(best, "comment_id", "left")
    return out.select("comment_id", "actual", "predicted",
                      F.coalesce(F.col("cosine"), F.lit(0.0)).alias("cosine"))


def subreddit_clusters(spark: SparkSession, data_dir: str, k: int = 10, min_length: int = 50000,
                       vocab_size: int = 20000) -> DataFrame:
    """Sort the kept communities into ``k`` families by their TF-IDF words."""
    p = _fit(spark, data_dir, min_length, vocab_size)
    found = clustering.cluster(p.normalized.withColumnRenamed(GROUP, "row"), p.kept.withColumnRenamed(GROUP, "row"), k)
    return found.withColumnRenamed("row", GROUP)


def subreddit_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of comments and their mean and median score per community; each comment counts once."""
    scores = _comments(spark, data_dir).select("comment_id", GROUP, "score").dropDuplicates(["comment_id"])
    means = scores.groupBy(GROUP).agg(F.count(F.lit(1)).alias("comments"), F.avg("score").alias("mean_score"))
    medians = quantiles(scores, GROUP, "score", [0.5])
    return means.join(medians, GROUP).select(GROUP, "comments", "mean_score", F.col("q")[0].alias("median_score"))


def subreddit_monthly_shift(spark: SparkSession, data_dir: str, min_length: int = 50000, vocab_size: int = 20000,
                            k: int = 10) -> DataFrame:
    """Each community's likeness to its month before, and the ``k`` words that rose most since.

    All months are weighted by one vocabulary and its document frequencies over the whole time, so
    that a change in a weight is a change in use.
    """
    work_dir(spark)
    month = F.trunc(F.to_date("created_utc"), "month")
    docs = _comments(spark, data_dir).where(F.col("body").isNotNull()).select(GROUP, month.alias("month"), "body")
    part = F.struct(GROUP, "month")
    lengths = tv.group_lengths(docs.withColumn("part", part), "part", "body", min_length).select("part.*", "clean_length")
    # One character joins the months of a community, as it joins comments.
    total = F.sum(F.col("clean_length") + 1).over(Window.partitionBy(GROUP)) - 1
    months = lengths.withColumn("total", total).where(F.col("total") >= min_length).select(GROUP, "month").checkpoint()
    kept = months.select(GROUP).distinct()
    n = kept.count()
    counts = (tv.term_counts(docs.join(broadcast_if_small(kept), GROUP, "left_semi").withColumn("part", part), "part", "body")
              .select("part.*", "term", "tf").checkpoint())
    vocab = tv.vocabulary(counts.groupBy(GROUP, "term").agg(F.sum("tf").alias("tf")), GROUP, n, vocab_size)
    weights = tv.tfidf(counts, vocab, n).withColumn("part", part)
    vectors = tv.l2_normalize(weights, "part").select("part.*", "term", "weight")
    return monthly_shift(vectors, months.where(F.col(GROUP).isNotNull()), GROUP, k)


def comment_ingest(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Validated, de-duplicated comment table partitioned by UTC month; bad rows quarantined."""
    clean, bad = quality.validate_comments(_comments(spark, data_dir))
    return quality.write_split(spark, clean, bad, output or fresh_dir(spark, "comment_ingest"),
                               partition_by=["month"]).select(
        "comment_id", GROUP, "author", "body", "score", "created_utc", "month")


# Spark ML's default English stop words that can match a cleaned term (the list's words
# without an apostrophe, in the list's order); words with apostrophes never survive cleaning.
MATCHABLE_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his himself "
    "she her hers herself it its itself they them their theirs themselves what which who whom "
    "this that these those am is are was were be been being have has had having do does did "
    "doing a an the and but if or because as until while of at by for with about against "
    "between into through during before after above below to from up down in out on off over "
    "under again further then once here there when where why how all any both each few more "
    "most other some such no nor not only own same so than too very s t can will just don "
    "should now cannot could ought would"
).split()

_DUCK_LETTERS = r"lower(regexp_replace(body, '[^A-Za-z \t\n\x0b\x0c\r]', '', 'g'))"
_DUCK_STOP = "[" + ", ".join(f"'{w}'" for w in MATCHABLE_STOP_WORDS) + "]"


def _model_sql(where: str = "TRUE", min_length: int = 50000, vocab_size: int = 20000) -> str:
    """CTEs docs, len, kept, nk, tf, vocab, w (weights) and nw (unit vectors) in DuckDB."""
    return f"""
docs AS (SELECT subreddit, {_DUCK_LETTERS} AS c FROM comments WHERE body IS NOT NULL AND {where}),
len AS (SELECT subreddit, count(*)::BIGINT AS comments, (sum(length(c)) + count(*) - 1)::BIGINT AS clean_length
        FROM docs GROUP BY subreddit),
kept AS (SELECT subreddit FROM len WHERE clean_length >= {min_length}),
nk AS (SELECT count(*) AS n FROM kept),
terms AS (SELECT subreddit, unnest(regexp_extract_all(c, '[a-z]+')) AS term FROM docs
          WHERE subreddit IN (SELECT subreddit FROM kept)),
tf0 AS (SELECT subreddit, term, count(*)::BIGINT AS tf FROM terms
        WHERE NOT list_contains({_DUCK_STOP}, term) GROUP BY subreddit, term),
vocab AS (SELECT term, sum(tf)::BIGINT AS total, count(*)::BIGINT AS df FROM tf0 GROUP BY term
          ORDER BY total DESC, term LIMIT {vocab_size}),
tf AS (SELECT * FROM tf0 WHERE term IN (SELECT term FROM vocab)),
w AS (SELECT subreddit, term, tf, tf * ln((n + 1.0) / (df + 1.0)) AS weight FROM tf JOIN vocab USING (term), nk),
nw AS (SELECT subreddit, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY subreddit)) AS weight
       FROM w WHERE weight > 0),
cos AS (SELECT a.subreddit, b.subreddit AS other, sum(a.weight * b.weight) AS cosine
        FROM nw a JOIN nw b USING (term) WHERE a.subreddit <> b.subreddit GROUP BY a.subreddit, b.subreddit),
idx AS (SELECT subreddit, (row_number() OVER (ORDER BY subreddit) - 1)::BIGINT AS index FROM kept)
"""


_MODEL = _model_sql()

GROUP_DOCUMENTS_SQL = """
SELECT subreddit, string_agg(body, ' ' ORDER BY created_utc, comment_id, body) AS body, count(*)::BIGINT AS comments
FROM comments WHERE body IS NOT NULL GROUP BY subreddit
"""

GROUP_CLEAN_LENGTHS_SQL = f"""
WITH {_MODEL}
SELECT subreddit, comments, clean_length, clean_length >= 50000 AS kept FROM len
"""

COMMENT_TOKENS_SQL = f"""
WITH d AS (SELECT DISTINCT comment_id, subreddit, body FROM comments)
SELECT comment_id, subreddit,
       coalesce(list_filter(regexp_extract_all({_DUCK_LETTERS}, '[a-z]+'),
                            lambda t: NOT list_contains({_DUCK_STOP}, t)), []) AS terms
FROM d
"""

SUBREDDIT_VOCABULARY_SQL = f"""
WITH {_MODEL}
SELECT term, total, df, row_number() OVER (ORDER BY total DESC, term)::BIGINT AS rank FROM vocab
"""

SUBREDDIT_TERM_FREQUENCIES_SQL = f"WITH {_MODEL} SELECT subreddit, term, tf FROM tf"

SUBREDDIT_TFIDF_SQL = f"WITH {_MODEL} SELECT subreddit, term, tf, weight FROM w WHERE weight > 0"

SUBREDDIT_TFIDF_NORMALIZED_SQL = f"WITH {_MODEL} SELECT subreddit, term, weight FROM nw"

SUBREDDIT_INDEX_SQL = f"WITH {_MODEL} SELECT subreddit, index FROM idx"

SUBREDDIT_COSINE_SIMILARITY_SQL = f"WITH {_MODEL} SELECT subreddit, other, cosine FROM cos WHERE cosine > 0"

SUBREDDIT_DOT_PRODUCTS_SQL = f"""
WITH {_MODEL}, nz AS (SELECT * FROM w WHERE weight <> 0)
SELECT * FROM (SELECT a.subreddit, b.subreddit AS other, sum(a.weight * b.weight) AS dot
               FROM nz a JOIN nz b USING (term) GROUP BY a.subreddit, b.subreddit) WHERE dot <> 0
"""

SUBREDDIT_TOP_TERMS_SQL = f"""
WITH {_MODEL},
r AS (SELECT subreddit, term, weight,
             row_number() OVER (PARTITION BY subreddit ORDER BY round(weight, 6) DESC, term) AS rank
      FROM w WHERE weight > 0)
SELECT subreddit, rank::INT AS rank, term, weight FROM r WHERE rank <= 10
"""

SUBREDDIT_NEIGHBORS_SQL = f"""
WITH {_MODEL},
r AS (SELECT subreddit, other, cosine,
             row_number() OVER (PARTITION BY subreddit ORDER BY round(cosine, 6) DESC, other) AS rank
      FROM cos WHERE cosine > 0)
SELECT subreddit, rank::INT AS rank, other, cosine FROM r WHERE rank <= 10
"""

SUBREDDIT_SIMILARITY_ROWS_SQL = f"""
WITH {_MODEL},
s AS (SELECT subreddit, list(other ORDER BY other) AS others, list(cosine ORDER BY other) AS cosines
      FROM cos WHERE cosine > 0 GROUP BY subreddit)
SELECT idx.subreddit, index, coalesce(others, []) AS others, coalesce(cosines, []::DOUBLE[]) AS cosines
FROM idx LEFT JOIN s USING (subreddit)
"""

SUBREDDIT_PROFILES_SQL = f"""
WITH {_MODEL},
tw AS (SELECT subreddit, term, weight,
              row_number() OVER (PARTITION BY subreddit ORDER BY round(weight, 6) DESC, term) AS rank
       FROM w WHERE weight > 0),
tn AS (SELECT subreddit, other, cosine,
              row_number() OVER (PARTITION BY subreddit ORDER BY round(cosine, 6) DESC, other) AS rank
       FROM cos WHERE cosine > 0),
pw AS (SELECT subreddit, list(term ORDER BY rank) AS top_words, list(weight ORDER BY rank) AS top_weights
       FROM tw WHERE rank <= 10 GROUP BY subreddit),
pn AS (SELECT subreddit, list(other ORDER BY rank) AS neighbors, list(cosine ORDER BY rank) AS neighbor_cosines
       FROM tn WHERE rank <= 10 GROUP BY subreddit)
SELECT idx.subreddit, index, coalesce(top_words, []) AS top_words, coalesce(top_weights, []::DOUBLE[]) AS top_weights,
       coalesce(neighbors, []) AS neighbors, coalesce(neighbor_cosines, []::DOUBLE[]) AS neighbor_cosines
FROM idx LEFT JOIN pw USING (subreddit) LEFT JOIN pn USING (subreddit)
"""

TFIDF_FIT_THEN_APPLY_SQL = f"""
WITH {_model_sql("created_utc < TIMESTAMP '2026-05-01 00:00:00'")},
later AS (SELECT subreddit, {_DUCK_LETTERS} AS c FROM comments
          WHERE body IS NOT NULL AND created_utc >= TIMESTAMP '2026-05-01 00:00:00'),
lt AS (SELECT subreddit, unnest(regexp_extract_all(c, '[a-z]+')) AS term FROM later),
ltf AS (SELECT subreddit, term, count(*)::BIGINT AS tf FROM lt WHERE term IN (SELECT term FROM vocab)
        GROUP BY subreddit, term),
lw AS (SELECT subreddit, term, tf, tf * ln((n + 1.0) / (df + 1.0)) AS weight FROM ltf JOIN vocab USING (term), nk)
SELECT subreddit, term, tf, weight FROM lw WHERE weight > 0
"""

COMMENT_INGEST_SQL = """
SELECT DISTINCT comment_id, subreddit, author, body, score, created_utc,
       date_trunc('month', created_utc)::DATE AS month
FROM comments WHERE comment_id IS NOT NULL AND subreddit IS NOT NULL AND created_utc IS NOT NULL
"""

COMMENT_NEAREST_SUBREDDIT_SQL = f"""
WITH {_model_sql("created_utc < TIMESTAMP '2026-05-01 00:00:00'")},
t AS (SELECT DISTINCT comment_id, subreddit AS actual, body FROM comments
      WHERE created_utc >= TIMESTAMP '2026-05-01 00:00:00' AND body IS NOT NULL),
tt AS (SELECT comment_id, unnest(regexp_extract_all({_DUCK_LETTERS}, '[a-z]+')) AS term FROM t),
ttf AS (SELECT comment_id, term, count(*) AS tf FROM tt WHERE term IN (SELECT term FROM vocab) GROUP BY comment_id, term),
tw AS (SELECT comment_id, term, tf * ln((n + 1.0) / (df + 1.0)) AS weight FROM ttf JOIN vocab USING (term), nk),
tn AS (SELECT comment_id, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY comment_id)) AS weight
       FROM tw WHERE weight > 0),
sc AS (SELECT comment_id, nw.subreddit AS predicted, sum(tn.weight * nw.weight) AS cosine
       FROM tn JOIN nw USING (term) GROUP BY comment_id, nw.subreddit),
best AS (SELECT * FROM sc QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY cosine DESC, predicted) = 1)
SELECT t.comment_id, actual, predicted, coalesce(cosine, 0.0) AS cosine FROM t LEFT JOIN best USING (comment_id)
"""


def category_top_terms(spark: SparkSession, data_dir: str, vocab_size: int = 20000, k: int = 10) -> DataFrame:
    """Most characteristic TF-IDF words of each business category, from its businesses' tips.

    Terms are counted per business first, so a hot business is one row per term before the
    join to its categories; a business lists each category name once.
    """
    tips = read_table(spark, data_dir, "tips").where(F.col("text").isNotNull()).select("business_id", "text")
    cats = (read_table(spark, data_dir, "businesses").where(F.col("categories").isNotNull())
            .select("business_id", F.array_distinct(F.split("categories", ";", -1)).alias("cats")))
    per_business = tv.term_counts(tips, "business_id", "text")
    tf = (per_business.join(cats, "business_id")
          .select(F.explode("cats").alias("category"), "term", "tf")
          .groupBy("category", "term").agg(F.sum("tf").alias("tf")))
    docs = (tips.select("business_id").distinct().join(cats, "business_id")
            .select(F.explode("cats").alias("category")).distinct())
    n = docs.count()
    vocab = tv.vocabulary(tf, "category", n, vocab_size)
    weights = tv.tfidf(tf.join(F.broadcast(vocab.select("term")), "term", "left_semi"), vocab, n)
    return tv.top_terms(weights, "category", k)


CATEGORY_TOP_TERMS_SQL = f"""
WITH tp AS (SELECT business_id, {_DUCK_LETTERS.replace('body', 'text')} AS c FROM tips WHERE text IS NOT NULL),
cats AS (SELECT business_id, unnest(list_distinct(string_split(categories, ';'))) AS category
         FROM businesses WHERE categories IS NOT NULL),
docs AS (SELECT DISTINCT category FROM (SELECT DISTINCT business_id FROM tp) JOIN cats USING (business_id)),
nk AS (SELECT count(*) AS n FROM docs),
terms AS (SELECT business_id, unnest(regexp_extract_all(c, '[a-z]+')) AS term FROM tp),
bt AS (SELECT business_id, term, count(*) AS tf FROM terms WHERE NOT list_contains({_DUCK_STOP}, term)
       GROUP BY business_id, term),
tf0 AS (SELECT category, term, sum(tf)::BIGINT AS tf FROM bt JOIN cats USING (business_id) GROUP BY category, term),
vocab AS (SELECT term, sum(tf) AS total, count(*) AS df FROM tf0 GROUP BY term ORDER BY total DESC, term LIMIT 20000),
w AS (SELECT category, term, tf * ln((n + 1.0) / (df + 1.0)) AS weight
      FROM tf0 JOIN vocab USING (term), nk),
r AS (SELECT category, term, weight,
             row_number() OVER (PARTITION BY category ORDER BY round(weight, 6) DESC, term) AS rank
      FROM w WHERE weight > 0)
SELECT category, rank::INT AS rank, term, weight FROM r WHERE rank <= 10
"""

SUBREDDIT_SCORE_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT comment_id, subreddit, score FROM comments)
SELECT subreddit, count(*)::BIGINT AS comments, avg(score)::DOUBLE AS mean_score,
       quantile_cont(score::DOUBLE, 0.5) AS median_score
FROM d GROUP BY subreddit
"""

SUBREDDIT_MONTHLY_SHIFT_SQL = f"""
WITH {_MODEL},
parts AS (SELECT subreddit, date_trunc('month', created_utc)::DATE AS month, {_DUCK_LETTERS} AS c
          FROM comments WHERE body IS NOT NULL AND subreddit IN (SELECT subreddit FROM kept)),
months AS (SELECT DISTINCT subreddit, month FROM parts),
counts AS (SELECT subreddit, month, term, count(*) AS tf
           FROM (SELECT subreddit, month, unnest(regexp_extract_all(c, '[a-z]+')) AS term FROM parts) GROUP BY ALL),
mw AS (SELECT subreddit, month, term, tf * ln((n + 1.0) / (df + 1.0)) AS weight FROM counts JOIN vocab USING (term), nk),
v AS (SELECT subreddit, month, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY subreddit, month)) AS weight
      FROM mw WHERE weight > 0),
past AS (SELECT a.subreddit, a.month, b.month AS month_before
         FROM months a JOIN months b ON a.subreddit = b.subreddit AND b.month = a.month - INTERVAL 1 MONTH),
old AS (SELECT p.subreddit, p.month, v.term, v.weight
        FROM past p JOIN v ON v.subreddit = p.subreddit AND v.month = p.month_before),
similar_ AS (SELECT subreddit, month, sum(v.weight * old.weight) AS s FROM v JOIN old USING (subreddit, month, term)
             GROUP BY ALL),
gains AS (SELECT subreddit, month, term, round(v.weight - coalesce(old.weight, 0), 6) AS gain
          FROM v JOIN past USING (subreddit, month) LEFT JOIN old USING (subreddit, month, term)),
top AS (SELECT *, row_number() OVER (PARTITION BY subreddit, month ORDER BY gain DESC, term) AS r FROM gains WHERE gain > 0),
rising AS (SELECT subreddit, month, list(term ORDER BY r) AS rising FROM top WHERE r <= 10 GROUP BY ALL)
SELECT m.subreddit, m.month, CASE WHEN p.month IS NOT NULL THEN coalesce(s.s, 0.0) END AS similarity,
       coalesce(r.rising, []) AS rising
FROM months m LEFT JOIN past p USING (subreddit, month) LEFT JOIN similar_ s USING (subreddit, month)
LEFT JOIN rising r USING (subreddit, month)
"""
