"""TF-IDF profiles of groups of documents and the similarity between groups.

Everything is kept in long form ``(group, term, value)``: term counts are aggregated per group
and term (map-side combined), the vocabulary is a bounded top-k of terms, and similarities are
a sparse self-join on the term. Only output formatting packs rows into arrays.

Conventions: a group's cleaned length is the sum of its cleaned texts' lengths plus one per
join between them; ``idf = ln((n + 1) / (df + 1))`` with ``n`` the number of kept groups, so a
term found in every group weighs 0; rankings compare values rounded to six decimals and break
ties by name.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions import text as tx
from murmur.operators.ranking import top_k_per_group

RANK_DECIMALS = 6
PROFILES_AT_ONCE = 500        # profiles that a task holds as a table of all their terms
_WEIGHTS_AT_ONCE = 3_000_000  # weights of vectors that a task scores


def english_stop_words() -> list[str]:
    """Spark ML's default English stop-word list (181 words)."""
    from pyspark.ml.feature import StopWordsRemover
    return StopWordsRemover.loadDefaultStopWords("english")


def clean_terms(text: Column, stop_words: Sequence[str] | None = None) -> Column:
    """Letter runs of the letters-only, lower-cased text, less stop words, in order."""
    words = list(stop_words if stop_words is not None else english_stop_words())
    return F.filter(tx.letter_runs(tx.letters_only(text)), lambda t: ~t.isin(words))


def group_lengths(docs: DataFrame, group: str, text: str, min_length: int) -> DataFrame:
    """``(group, comments, clean_length, kept)`` over rows with a non-null text."""
    rows = docs.where(F.col(text).isNotNull())
    stats = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("comments"),
        F.sum(F.length(tx.letters_only(F.col(text)))).alias("_chars"))
    length = (F.col("_chars") + F.col("comments") - 1).cast("bigint")
    return stats.select(group, "comments", length.alias("clean_length"),
                        (length >= min_length).alias("kept"))


def term_counts(docs: DataFrame, group: str, text: str) -> DataFrame:
    """``(group, term, tf)``: occurrences of each term in each group's documents."""
    terms = docs.select(group, F.explode(clean_terms(F.col(text))).alias("term"))
    return terms.groupBy(group, "term").agg(F.count(F.lit(1)).alias("tf"))


def vocabulary(tf: DataFrame, group: str, n_groups: int, vocab_size: int = 20000,
               min_df: float = 1.0) -> DataFrame:
    """``(term, total, df, rank)``: the ``vocab_size`` commonest terms by total count.

    ``tf`` holds one row per group and term, so a term's row count is its document frequency.

    ``min_df`` is a group count from 1 upward and a fraction of ``n_groups`` below 1. The cut
    is a bounded top-k (``TakeOrderedAndProject``), ties by term.
    """
    threshold = min_df if min_df >= 1 else min_df * n_groups
    stats = tf.groupBy("term").agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))
    stats = stats.where(F.col("df") >= threshold)
    top = stats.orderBy(F.desc("total"), F.asc("term")).limit(vocab_size)
    order = Window.orderBy(F.desc("total"), F.asc("term"))
    return top.withColumn("rank", F.row_number().over(order).cast("bigint"))


def idf(df: Column, n_groups: int) -> Column:
    return F.log((F.lit(n_groups) + 1) / (df + 1))


def tfidf(tf: DataFrame, vocab: DataFrame, n_groups: int) -> DataFrame:
    """``(group..., term, tf, weight)`` for vocabulary terms; the vocabulary is broadcast.

    Its size is bounded by ``vocab_size``, so the broadcast does not grow with the data.
    """
    v = F.broadcast(vocab.select("term", "df"))
    return tf.join(v, "term").withColumn("weight", F.col("tf") * idf(F.col("df"), n_groups)).drop("df")


def l2_normalize(weights: DataFrame, group: str) -> DataFrame:
    """Positive weights scaled so each group's vector has length 1."""
    positive = weights.where(F.col("weight") > 0)
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy(group)))
    return positive.select(group, "term", (F.col("weight") / norm).alias("weight"))


def _pair_products(weights: DataFrame, group: str) -> DataFrame:
    """Per unordered pair ``a < b`` of groups sharing a term: the sum of weight products."""
    left = weights.select(F.col(group).alias("a"), "term", F.col("weight").alias("wa"))
    right = weights.select(F.col(group).alias("b"), "term", F.col("weight").alias("wb"))
    pairs = left.join(right, "term").where(F.col("a") < F.col("b"))
    return pairs.groupBy("a", "b").agg(F.sum(F.col("wa") * F.col("wb")).alias("value"))


def _mirror(tri: DataFrame, group: str, other: str, value: str) -> DataFrame:
    one = tri.select(F.col("a").alias(group), F.col("b").alias(other), F.col("value").alias(value))
    two = tri.select(F.col("b").alias(group), F.col("a").alias(other), F.col("value").alias(value))
    return one.unionByName(two)


def dot_products(weights: DataFrame, group: str, other: str = "other") -> DataFrame:
    """Sparse ``W · Wᵀ``: one row per ordered pair of groups (self included) with a non-zero dot.

    Only one triangle is computed by the join; it is mirrored, and the diagonal is each group's
    sum of squares.
    """
    nz = weights.where(F.col("weight") != 0)
    off = _mirror(_pair_products(nz, group), group, other, "dot")
    diag = nz.groupBy(group).agg(F.sum(F.col("weight") * F.col("weight")).alias("dot")) \
        .select(group, F.col(group).alias(other), "dot")
    return off.unionByName(diag).where(F.col("dot") != 0)


def cosine_similarity(normalized: DataFrame, group: str, other: str = "other") -> DataFrame:
    """``(group, other, cosine)`` for every ordered pair of different groups with cosine > 0."""
    cos = _mirror(_pair_products(normalized, group), group, other, "cosine")
    return cos.where(F.col("cosine") > 0)


def top_terms(weights: DataFrame, group: str, k: int = 10) -> DataFrame:
    """``(group, rank, term, weight)``: the ``k`` highest positive weights per group."""
    positive = weights.where(F.col("weight") > 0)
    order = [F.desc(F.round("weight", RANK_DECIMALS)), F.asc("term")]
    ranked = top_k_per_group(positive, [group], order, k)
    return ranked.select(group, F.col("rank").cast("int"), "term", "weight")


def top_neighbors(cosines: DataFrame, group: str, other: str = "other", k: int = 10,
                  value: str = "cosine") -> DataFrame:
    """``(group, rank, other, cosine)``: the ``k`` most similar other groups, cosine > 0."""
    positive = cosines.where((F.col(value) > 0) & (F.col(group) != F.col(other)))
    order = [F.desc(F.round(value, RANK_DECIMALS)), F.asc(other)]
    ranked = top_k_per_group(positive, [group], order, k)
    return ranked.select(group, F.col("rank").cast("int"), other, value)


def pruned_vectors(normalized: DataFrame, group: str, residual: float = 0.009) -> DataFrame:
    """Each unit vector less its smallest weights whose squares sum to at most ``residual``².

    The dropped part has norm <= ``residual``, so any cosine between pruned vectors differs
    from the exact cosine by at most ``2 * residual``, while the low-weight, high-df terms
    that make the pair join expensive are the first to go.
    """
    desc = Window.partitionBy(group).orderBy(F.desc("weight"), F.asc("term"))
    before = F.coalesce(F.sum(F.col("weight") * F.col("weight")).over(
        desc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    return normalized.withColumn("_mass", before).where(
        F.col("_mass") < 1 - residual * residual).drop("_mass")


def likely_pairs(normalized: DataFrame, group: str, least: float = 0.05) -> DataFrame:
    """``(a, b)`` with ``a < b``: every pair of groups with a cosine of at least ``least``, and few others.

    Each unit vector is split into its rarer terms and a tail of its commonest ones whose norm is
    below half of ``least``. Terms rank alike in all vectors, so of two groups the one whose tail
    starts first shares its other terms with the other group's rarer ones. The tail adds less than
    its norm to the cosine, hence the rarer terms alone must reach the other half. Common terms,
    which would pair almost every group with every other, are never joined.
    """
    df = normalized.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    commonest_first = Window.partitionBy(group).orderBy(F.desc("_df"), F.asc("term"))
    tail = F.sum(F.col("weight") * F.col("weight")).over(commonest_first.rowsBetween(Window.unboundedPreceding, 0))
    rarer = normalized.join(df, "term").withColumn("_tail", tail).where(F.col("_tail") >= (least / 2) ** 2)
    products = _pair_products(rarer, group)
    return products.where(F.col("value") >= least / 2 - 1e-9).select("a", "b")


def cosines_of_pairs(pairs: DataFrame, normalized: DataFrame, group: str, other: str = "other") -> DataFrame:
    """``(group, other, cosine)`` in both directions for the given pairs ``(a, b)`` only."""
    left = normalized.select(F.col(group).alias("a"), "term", F.col("weight").alias("wa"))
    right = normalized.select(F.col(group).alias("b"), "term", F.col("weight").alias("wb"))
    products = pairs.join(left, "a").join(right, ["b", "term"])
    return _mirror(products.groupBy("a", "b").agg(F.sum(F.col("wa") * F.col("wb")).alias("value")), group, other, "cosine")


def nearest_groups(vectors: DataFrame, profiles: DataFrame) -> DataFrame:
    """``(id, group, cosine)``: the group whose profile is nearest to each vector, ties by name.

    ``vectors`` holds ``(id, term, weight)`` and ``profiles`` ``(group, term, weight)``, both of length 1, with
    terms numbered from 0; vectors that share no term with any profile are left out. Every vector meets
    every profile, so the cosines are never rows of a table: a task scores one block of vectors
    against one block of profiles, some vectors at a time, and returns the best group of each.
    """
    across = profiles.select("group").distinct().count() // PROFILES_AT_ONCE + 1
    down = vectors.count() // _WEIGHTS_AT_ONCE + vectors.sparkSession.sparkContext.defaultParallelism

    def pack(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        names, column = np.unique(own["group"].to_numpy(), return_inverse=True)
        numbers = np.stack([column, own["term"]]).astype(np.int32)
        return pd.DataFrame({"j": key[0], "names": [list(names)], "places": [numbers.tobytes()],
                             "weights": [own["weight"].to_numpy(float).tobytes()]})

    packed = (profiles.withColumn("j", F.pmod(F.hash("group"), F.lit(across))).groupBy("j")
              .applyInPandas(pack, "j int, names array<string>, places binary, weights binary")
              .withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(down - 1)))))
    dealt = (vectors.withColumn("i", F.pmod(F.hash("id"), F.lit(down)))
             .withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(across - 1)))))

    def score(vectors: pd.DataFrame, profiles: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"id": [], "group": [], "cosine": []}, dtype=object)
        if not len(vectors) or not len(profiles):
            return none
        names = np.array(profiles["names"][0], object)
        column, term = np.frombuffer(profiles["places"][0], np.int32).reshape(2, -1)
        table = np.zeros((max(term.max(), vectors["term"].max()) + 1, len(names)))
        table[term, column] = np.frombuffer(profiles["weights"][0])
        vectors = vectors.sort_values(["id", "term"])
        term, weight = vectors["term"].to_numpy(), vectors["weight"].to_numpy()
        first = np.flatnonzero((vectors["id"] != vectors["id"].shift()).to_numpy())
        ends, found = np.append(first[1:], len(term)), []
        for some in np.array_split(np.arange(len(first)), len(term) // 10_000 + 1):
            if len(some):
                start, end = first[some[0]], ends[some[-1]]
                cosines = np.add.reduceat(table[term[start:end]] * weight[start:end, None], first[some] - start)
                best = cosines.argmax(axis=1)
                found.append(pd.DataFrame({"id": vectors["id"].to_numpy()[first[some]], "group": names[best],
                                           "cosine": cosines[np.arange(len(some)), best]}))
        return pd.concat(found).query("cosine > 0")

    kind = dict(vectors.dtypes)["id"]
    scored = dealt.groupBy("i", "j").cogroup(packed.groupBy("i", "j")).applyInPandas(
        score, f"id {kind}, group string, cosine double")
    return top_k_per_group(scored, ["id"], [F.desc("cosine"), F.asc("group")], 1).drop("rank")


def sparse_matmul(left: DataFrame, right: DataFrame) -> DataFrame:
    """Product of two coordinate matrices ``(i, j, value)``: an equi-join on the shared index.

    Zero entries may be omitted from both inputs; the result holds only non-zero products'
    sums, with partial aggregation before the shuffle on ``(i, j)``.
    """
    a = left.select(F.col("i"), F.col("j").alias("_k"), F.col("value").alias("_a"))
    b = right.select(F.col("i").alias("_k"), F.col("j"), F.col("value").alias("_b"))
    return (a.join(b, "_k").groupBy("i", "j").agg(F.sum(F.col("_a") * F.col("_b")).alias("value"))
            .where(F.col("value") != 0))
