"""Word and n-gram counts, key/value sums and inverted indexes.

Each count is ``explode`` plus ``groupBy().count()``: map-side partial aggregation combines
repeats before the shuffle, so a hot word costs one partial row per task, not one per use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions import text as tx
from murmur.functions import values as vx


def gram_counts(df: DataFrame, tokens: Column, n: int = 1) -> DataFrame:
    """``(gram, n)``: occurrences of every n-gram of ``tokens`` over all rows."""
    # The token array is materialised as a column first: a lambda that refers to an array
    # expression would evaluate that expression again for every position.
    toks = df.select(tokens.alias("_tok"))
    grams = toks.select(F.explode(tx.ngrams(F.col("_tok"), n)).alias("gram"))
    return grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))


def unigram_counts(df: DataFrame, text: str = "text") -> DataFrame:
    return gram_counts(df, tx.ascii_tokens(F.col(text)), 1)


def bigram_counts(df: DataFrame, text: str = "text") -> DataFrame:
    return gram_counts(df, tx.ascii_tokens(F.col(text)), 2)


def trigram_counts(df: DataFrame, text: str = "text") -> DataFrame:
    return gram_counts(df, tx.ascii_tokens(F.col(text)), 3)


def loose_unigram_counts(df: DataFrame, text: str = "text") -> DataFrame:
    return gram_counts(df, tx.loose_tokens(F.col(text)), 1)


def sum_by_key(pairs: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """``(key, total, n_values)`` over values that are integers in text; others skipped."""
    parsed = pairs.select(F.col(key), vx.integer_text(F.col(value)).alias("_v"))
    return (parsed.where(F.col("_v").isNotNull())
            .groupBy(key)
            .agg(F.sum("_v").alias("total"), F.count("_v").alias("n_values")))


def category_postings(businesses: DataFrame, key: str = "categories",
                      id_col: str = "business_id") -> DataFrame:
    """Long form of the inverted index: one ``(category, id)`` row per listed category.

    Categories are lower-cased and untrimmed; null categories count as the empty string, and
    a category listed twice by one business gives two rows.
    """
    return businesses.select(
        F.explode(F.split(F.lower(F.coalesce(F.col(key), F.lit(""))), ";", -1)).alias("category"),
        F.col(id_col).alias("id"))


def inverted_index(businesses: DataFrame, key: str = "categories", id_col: str = "business_id",
                   salt_buckets: int = 32) -> DataFrame:
    """``(category, ids, n)``: lower-cased category to the sorted ids listing it.

    A hot category must not be gathered by a single task, so ids are first packed per
    ``(category, hash bucket of the id)`` and only the sorted chunks meet in the final merge.
    """
    postings = category_postings(businesses, key, id_col)
    salted = postings.withColumn("_b", F.pmod(F.xxhash64("id"), F.lit(salt_buckets)))
    chunks = salted.groupBy("category", "_b").agg(F.collect_list("id").alias("_ids"))
    return (chunks.groupBy("category")
            .agg(F.array_sort(F.flatten(F.collect_list("_ids"))).alias("ids"))
            .select("category", "ids", F.size("ids").cast("bigint").alias("n")))
